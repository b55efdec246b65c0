"""Why a decision tree gave a row its probability: the exact Shapley value of every input column.

The value of a set of known columns is the tree's probability when only these send the
row its own way, and every other split gives the mean of both sides, weighted by their
training rows.  A leaf's part in it is a product over the columns on its path, so it
depends only on which of these columns the row satisfies.  The effects of each such
pattern are worked out once for each leaf, and rows only look them up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstudy.operators.models import FittedModel


@dataclass
class Leaf:
    """The columns on a leaf's path with their splits (slot, threshold, whether below it), and the effects of each pattern."""

    columns: list[int]
    splits: list[list[tuple[int, float, bool]]]
    effects: np.ndarray


def leaf_effects(probability: float, shares: list[float]) -> np.ndarray:
    """Effect of each column on a leaf's part, by the pattern of satisfied columns (bit c for column c)."""
    k = len(shares)
    pattern = np.arange(1 << k)
    known = [(pattern >> c & 1).astype(float) for c in range(k)]
    out = np.zeros((1 << k, k))
    for c in range(k):
        rest = [d for d in range(k) if d != c]
        # Sums over all sets of other columns, by the set's size.
        by_size = np.zeros((k, 1 << k))
        by_size[0] = probability
        for d in rest:
            longer = by_size * known[d]
            by_size = by_size * shares[d]
            by_size[1:] += longer[:-1]
        weight = np.array([factorial(s) * factorial(k - s - 1) / factorial(k) for s in range(k)])
        out[:, c] = (weight @ by_size) * (known[c] - shares[c])
    return out


def leaves(model: FittedModel) -> tuple[list[Leaf], float]:
    """The leaves of a fitted tree, and the share of positive training rows."""
    slots = model.encoder.slots()
    names = [*model.encoder.categorical, *model.encoder.numeric]
    column = [names.index(name) for _, name, _ in slots]
    found: list[Leaf] = []

    def counts(node) -> np.ndarray:
        return np.array(list(node.impurityStats().stats()))

    def walk(node, path: dict[int, tuple[float, list]]) -> None:
        held = counts(node)
        if node.subtreeDepth() == 0:
            shares = [share for share, _ in path.values()]
            found.append(Leaf(list(path), [s for _, s in path.values()], leaf_effects(held[1] / held.sum(), shares)))
            return
        slot, threshold = node.split().featureIndex(), node.split().threshold()
        for child, below in ((node.leftChild(), True), (node.rightChild(), False)):
            share, splits = path.get(column[slot], (1.0, []))
            part = share * counts(child).sum() / held.sum()
            walk(child, path | {column[slot]: (part, [*splits, (slot, threshold, below)])})

    root = model.model._call_java("rootNode")
    walk(root, {})
    total = counts(root)
    return found, float(total[1] / total.sum())


def effects(x: np.ndarray, found: list[Leaf], columns: int) -> np.ndarray:
    """The effect of each column for each row of feature values."""
    out = np.zeros((len(x), columns))
    for leaf in found:
        pattern = np.zeros(len(x), np.int64)
        for bit, splits in enumerate(leaf.splits):
            holds = np.ones(len(x), bool)
            for slot, threshold, below in splits:
                holds &= (x[:, slot] <= threshold) == below
            pattern |= holds.astype(np.int64) << bit
        out[:, leaf.columns] += leaf.effects[pattern]
    return out


def explain_rows(model: FittedModel, rows: DataFrame, key: str) -> DataFrame:
    """key, probability, base_probability and one ``<column>_effect`` for each input column.

    The effects add up to the probability less the base, which is the share of positive
    training rows.  Rows with a missing number have nulls but for the base.
    """
    found, base = leaves(model)
    names = [f"{c}_effect" for c in (*model.encoder.categorical, *model.encoder.numeric)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known = batch["x"].notna().to_numpy()
            values = np.full((len(batch), len(names)), np.nan)
            if known.any():
                values[known] = effects(np.stack(batch["x"][known].to_numpy()), found, len(names))
            yield pd.DataFrame({key: batch[key], "probability": base + values.sum(axis=1), "base_probability": base} | dict(zip(names, values.T)))

    features = F.when(model.encoder.complete(), model.encoder.feature_array())
    kind = rows.schema[key].dataType.simpleString()
    schema = f"{key} {kind}, " + ", ".join(f"{c} double" for c in ("probability", "base_probability", *names))
    explained = rows.select(key, features.alias("x")).mapInPandas(run, schema)
    return explained.select(key, *(F.when(~F.isnan(c), F.col(c)).alias(c) for c in explained.columns[1:]))
