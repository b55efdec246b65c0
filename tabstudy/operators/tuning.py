"""Cross-validated model search with oversampling inside the folds.

For each fold k the model is fitted on the other folds, oversampled among
themselves only, and measured by exact AUC (on the positive-class
probability) on fold k as it is.  Folds come from the record key's hash, so
every copy of a record sits in one fold and no copy leaks into its own
validation fold.  The encoders are fitted once per fold and shared by all
candidates, and one fold's tables are kept at a time.
Fits run concurrently on a small thread pool, each as its own Spark jobs.

Candidates that differ only in a tree's depth, or only in the number of boosting
rounds, share one fit: the smaller models are the first levels, or the first
rounds, of the largest.

The winner has the highest mean AUC, ties going to the earlier candidate in
grid order, and is refitted on all oversampled training rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstudy.operators import metrics
from tabstudy.operators.features import CategoryEncoder
from tabstudy.operators.explain import leaf_profile
from tabstudy.operators.models import (
    DEFAULTS,
    FittedModel,
    encode,
    first_rounds,
    fit_encoded,
    kept_inputs,
    leaf_probabilities,
    repacked,
    with_thresholds,
)
from tabstudy.operators.sampling import oversample

# The study's search grids, in grid order (ties go to the earlier candidate).
GRIDS = {
    "logistic": [
        {"regParam": r, "elasticNetParam": e} for r in (0.01, 0.5, 2.0) for e in (0.0, 0.5, 1.0)
    ],
    "tree": [{"maxDepth": d} for d in range(1, 10)],
    "boosted": [
        {"maxDepth": d, "maxBins": b, "maxIter": i} for d in (2, 4, 6) for b in (20, 60) for i in (10, 20)
    ],
}


# The parameter that only adds to a smaller model of the same kind.
GROWS_BY = {"tree": "maxDepth", "boosted": "maxIter"}


@dataclass
class TuningResult:
    kind: str
    candidates: list[dict]
    fold_aucs: list[list[float | None]]
    best_index: int

    @property
    def mean_aucs(self) -> list[float | None]:
        out = []
        for aucs in self.fold_aucs:
            known = [a for a in aucs if a is not None]
            out.append(sum(known) / len(known) if known else None)
        return out

    @property
    def best(self) -> dict:
        return self.candidates[self.best_index]


def pick_best(means: list[float | None]) -> int:
    """Index of the highest mean; ties go to the earlier candidate."""
    best = None
    for i, m in enumerate(means):
        if m is not None and (best is None or m > means[best]):
            best = i
    return 0 if best is None else best


def shared_fits(kind: str, grid: list[dict]) -> list[list[int]]:
    """The candidates of the grid by index, those together that one fit serves."""
    groups: dict[object, list[int]] = {}
    for i, params in enumerate(grid):
        rest = {**DEFAULTS[kind], **params}
        rest.pop(GROWS_BY.get(kind), None)
        groups.setdefault(tuple(sorted(rest.items())) if kind in GROWS_BY else i, []).append(i)
    return list(groups.values())


def held_out_aucs(model: FittedModel, sizes: list[int], held: DataFrame) -> list[float | None]:
    """AUC on the held rows of the model at each of these sizes (depths or rounds)."""
    if model.kind == "tree":
        leaves = leaf_profile(model, held.where(F.col("label").isNotNull())).collect()  # one row for each leaf
        scores = [leaf_probabilities(model, depth) for depth in sizes]
        return [
            metrics.auc_of_counts([(p[r["leaf"]], r["positive_rows"], r["rows"] - r["positive_rows"]) for r in leaves])
            for p in scores
        ]
    largest = model.params["maxIter"]
    models = [model if n == largest else first_rounds(model, n) for n in sizes]
    # All sizes score the same distinct inputs.
    inputs = model.encoder.distinct_inputs(held).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return [metrics.auc_value(m.score(inputs), "probability", "label", "rows") for m in models]
    finally:
        inputs.unpersist()


def cross_validate(
    train: DataFrame,
    kind: str,
    categorical: list[str],
    numeric: list[str],
    grid: list[dict] | None = None,
    folds: int = 5,
    fold_col: str = "fold",
    parallelism: int = 4,
    partitions: int | None = None,
) -> TuningResult:
    """Mean held-out AUC per candidate over the folds of train (label, fold_col).

    One fold is prepared, serves all its candidates and is released before the
    next.  ``partitions`` repacks its tables; by default they keep their own.
    """
    grid = grid if grid is not None else GRIDS[kind]
    aucs: list[list[float | None]] = [[None] * folds for _ in grid]
    for k in range(folds):
        fit_rows = oversample(train.where(F.col(fold_col) != k), "label")
        encoder = CategoryEncoder.fit(fit_rows, categorical, numeric)
        held = repacked(train.where(F.col(fold_col) == k), partitions).persist(StorageLevel.MEMORY_AND_DISK)
        # The encoder and the encoded rows for each number of bins; a regression has no bins.
        encoded: dict[int | None, tuple[CategoryEncoder, DataFrame]] = {}
        try:
            # Materialise all now, once, rather than in several fits at a time.
            held.count()
            if kind in GROWS_BY:
                bins = sorted({{**DEFAULTS[kind], **params}["maxBins"] for params in grid})
                for b, binned in zip(bins, with_thresholds(fit_rows, encoder, bins)):
                    encoded[b] = binned, kept_inputs(fit_rows, binned, partitions)
            else:
                encoded[None] = encoder, repacked(encode(fit_rows, encoder), partitions).persist(StorageLevel.MEMORY_AND_DISK)
                encoded[None][1].count()

            def run(together: list[int]) -> list[float | None]:
                params = {**DEFAULTS[kind], **grid[together[0]]}
                fitted_by, rows = encoded[params.get("maxBins")]
                if kind not in GROWS_BY:
                    model = fit_encoded(rows, fitted_by, kind, **grid[together[0]])
                    return [metrics.auc_value(model.score(held), "probability", "label")]
                name = GROWS_BY[kind]
                sizes = [{**DEFAULTS[kind], **grid[i]}[name] for i in together]
                model = fit_encoded(rows, fitted_by, kind, **{**grid[together[0]], name: max(sizes)})
                return held_out_aucs(model, sizes, held)

            fits = shared_fits(kind, grid)
            with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
                for together, found in zip(fits, pool.map(run, fits)):
                    for ci, a in zip(together, found):
                        aucs[ci][k] = a
        finally:
            for _, rows in encoded.values():
                rows.unpersist()
            held.unpersist()
    result = TuningResult(kind, grid, aucs, 0)
    result.best_index = pick_best(result.mean_aucs)
    return result
