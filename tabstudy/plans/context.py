"""Shared steps of the study, computed once per session and tables folder.

Many jobs start from the same steps: the balance filter, the fences, the clean
table, the split, the oversampled training table, the fitted encoders and
models.  :func:`study` returns one :class:`Study` per session and tables
folder, and each step is computed on first use and kept.  Tables are written
once to the shared folder and read back, which cuts lineage and lets every
later job start from Parquet instead of recomputing the chain.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstudy.functions.labels import binary_label
from tabstudy.operators.features import CategoryEncoder
from tabstudy.operators.models import FittedModel, fit
from tabstudy.operators.outliers import Fences, drop_outliers, fit_fences, row_loss
from tabstudy.operators.sampling import assign_folds, assign_split, oversample, split_side
from tabstudy.operators.tuning import TuningResult, cross_validate
from tabstudy.session import run_dir, table_path, table_state
from tabstudy.sources import tables
from tabstudy.spec import CONTACTS, StudySpec

#: Rows of one written file.  A solver reads whole files in one task in every pass, so large
#: tables come in many files of even size.
ROWS_PER_FILE = 50_000

_STUDIES: dict[tuple, "Study"] = {}
_LOCK = threading.Lock()


def study(spark: SparkSession, tables_dir: str, spec: StudySpec = CONTACTS) -> "Study":
    """The session's study of the tables in tables_dir; a changed contact table starts a new one."""
    state = table_state(spark, table_path(tables_dir, tables.CONTACTS))
    key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"), spec, state)
    with _LOCK:
        if key not in _STUDIES:
            _STUDIES[key] = Study(spark, tables_dir, spec)
        return _STUDIES[key]


def study_of(rows: DataFrame, spec: StudySpec) -> "Study":
    """A study of any table, whose column roles ``spec`` names."""
    return Study(rows.sparkSession, "", spec, rows)


class Study:
    """The steps of one study: of the contacts in a tables folder, or of any table given as ``rows``."""

    def __init__(self, spark: SparkSession, tables_dir: str, spec: StudySpec, rows: DataFrame | None = None):
        self.spark = spark
        self.rows = rows
        self.tables_dir = tables_dir.rstrip("/")
        self.spec = spec
        self._memo: dict[str, object] = {}
        # Run folder of the clean table, once it is written.
        self.clean_path: str | None = None
        # Folder of the category encoders, once they are fitted.
        self.encoder_path: str | None = None
        # Concurrent fits during a model search: enough to keep the cores busy
        # while each fit runs its short jobs, bounded for large clusters.
        self.parallelism = min(8, max(2, spark.sparkContext.defaultParallelism))
        self._lock = threading.RLock()

    def _once(self, name: str, make):
        with self._lock:
            if name not in self._memo:
                self._memo[name] = make()
            return self._memo[name]

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write df as a Parquet table in a new run folder and read it back."""
        path = run_dir(self.spark, name)
        df.write.mode("errorifexists").option("maxRecordsPerFile", ROWS_PER_FILE).parquet(path)
        return self.spark.read.parquet(path)

    # -- loading and cleaning ----------------------------------------------

    def contacts(self) -> DataFrame:
        return tables.contacts(self.spark, self.tables_dir) if self.rows is None else self.rows

    def base(self) -> DataFrame:
        """Contacts whose balance is zero or more; null balances go too."""
        c = self.spec.nonnegative
        df = self.contacts()
        return df.where(F.col(c) >= 0) if c else df

    def fences(self) -> Fences:
        """Exact IQR fences of the outlier columns, fitted on the base rows."""
        return self._once("fences", lambda: fit_fences(self.base(), list(self.spec.outlier_columns)))

    def clean(self) -> DataFrame:
        """Clean rows: record key and the model columns, as a written table.

        The fences (q1, q3 and both bounds per column) and the share of base
        rows lost are written beside the clean rows, in the same run folder.
        """
        return self._once("clean", self._write_clean)

    def _write_clean(self) -> DataFrame:
        cols = [self.spec.key, *self.spec.model_columns]
        path = run_dir(self.spark, "clean_contacts")
        drop_outliers(self.base(), self.fences()).select(*cols).write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(f"{path}/rows")
        self.fences().to_frame(self.spark).coalesce(1).write.parquet(f"{path}/fences")
        row_loss(self.base(), self.fences()).coalesce(1).write.parquet(f"{path}/row_loss")
        self.clean_path = path
        return self.spark.read.parquet(f"{path}/rows")

    def labelled(self) -> DataFrame:
        """Clean rows with a numeric label; rows without one are left out."""
        s = self.spec
        return self.clean().withColumn("label", binary_label(s.target, s.positive, s.negative)).where(
            F.col("label").isNotNull()
        )

    def with_split(self) -> DataFrame:
        """Labelled rows with split = train or test by the key's hash."""
        s = self.spec
        return assign_split(self.labelled(), s.key, s.split_seed, s.train_share)

    def train(self) -> DataFrame:
        """Training rows before oversampling, each with its fold."""
        s = self.spec
        return self._once(
            "train",
            lambda: self.write(
                assign_folds(split_side(self.with_split(), "train"), s.key, s.fold_seed, s.folds), "train_contacts"
            ),
        )

    def test(self) -> DataFrame:
        return self._once("test", lambda: self.write(split_side(self.with_split(), "test"), "test_contacts"))

    def oversampled_train(self) -> DataFrame:
        """Training rows with each class repeated floor(largest / size) times."""
        return self._once(
            "oversampled", lambda: self.write(oversample(self.train(), "label"), "oversampled_train_contacts")
        )

    # -- encoding, models and tuning -------------------------------------------

    def encoder(self) -> CategoryEncoder:
        """Category encoders fitted on the oversampled training rows, saved in ``encoder_path`` for other tables."""
        return self._once("encoder", self._fit_encoder)

    def _fit_encoder(self) -> CategoryEncoder:
        s = self.spec
        found = CategoryEncoder.fit(self.oversampled_train(), list(s.categorical), list(s.numeric))
        path = run_dir(self.spark, "encoder")
        found.save(self.spark, path)
        self.encoder_path = path
        return found

    def model(self, kind: str) -> FittedModel:
        """The study's untuned model of this kind, fitted and kept with its encoders."""
        return self._once(f"model:{kind}", lambda: self._keep(fit(self.oversampled_train(), self.encoder(), kind), kind))

    def tuning(self, kind: str) -> TuningResult:
        """Five-fold search over the study's grid for this kind."""
        s = self.spec
        return self._once(
            f"tuning:{kind}",
            lambda: cross_validate(
                self.train(), kind, list(s.categorical), list(s.numeric), folds=s.folds, parallelism=self.parallelism
            ),
        )

    def tuned(self, kind: str) -> FittedModel:
        """The winning candidate of the search, refitted on all oversampled training rows."""
        return self._once(
            f"tuned:{kind}",
            lambda: self._keep(fit(self.oversampled_train(), self.encoder(), kind, **self.tuning(kind).best), f"tuned_{kind}"),
        )

    def _keep(self, model: FittedModel, name: str) -> FittedModel:
        """Save the fitted model with its encoders below the shared folder."""
        path = run_dir(self.spark, f"model_{name}")
        model.save(self.spark, path)
        model.path = path
        return model


def forget_studies() -> None:
    """Drop every kept study, so the next job recomputes its steps from the tables."""
    with _LOCK:
        _STUDIES.clear()
