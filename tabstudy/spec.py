"""Column roles of a study.

Operators never assume a column name: a frozen :class:`StudySpec` names the
categorical and numeric feature columns, the text target and its classes, the
record key and the columns checked for outliers.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class StudySpec:
    categorical: tuple[str, ...]
    numeric: tuple[str, ...]
    target: str
    positive: str
    negative: str
    key: str
    outlier_columns: tuple[str, ...]
    # Order of the clean model columns; empty means categorical, numeric, target.
    model_order: tuple[str, ...] = ()
    # Column that must be zero or more before anything else happens.
    nonnegative: str | None = None
    # Seed texts of the train/test split and of the cross-validation folds.
    split_seed: str = "42:"
    fold_seed: str = "fold42:"
    train_share: float = 0.7
    folds: int = 5

    @property
    def model_columns(self) -> list[str]:
        """The clean columns the models use, in the study's order."""
        return list(self.model_order or (*self.categorical, *self.numeric, self.target))

    @property
    def features(self) -> list[str]:
        return [*self.categorical, *self.numeric]


# The bank-marketing study: eight model columns in the order the study keeps
# them, four categorical and three numeric features, and the yes/no target.
CONTACTS = StudySpec(
    categorical=("marital", "education", "housing", "contact"),
    numeric=("balance", "duration", "campaign"),
    target="y",
    positive="yes",
    negative="no",
    key="record_id",
    outlier_columns=("balance", "duration", "campaign"),
    model_order=("marital", "education", "housing", "balance", "contact", "duration", "campaign", "y"),
    nonnegative="balance",
)
