"""Numeric labels from a text target."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabstudy.functions.text import normalize_text


def binary_label(col: Column | str, positive: str, negative: str) -> Column:
    """1.0 for the positive class, 0.0 for the negative one, null otherwise.

    Case and surrounding white space never change the label; the positive
    class is fixed by name, not by how often it occurs.
    """
    norm = normalize_text(col)
    return (
        F.when(norm == F.lit(positive.lower()), F.lit(1.0))
        .when(norm == F.lit(negative.lower()), F.lit(0.0))
        .otherwise(F.lit(None).cast("double"))
    )
