"""Time-ordered tuning: grid candidates scored on expanding-window folds, then refit and tested.

Folds are position ranges over the training rows ordered oldest first, so every model is
validated only on games later than all of its training games.  Each fit is a distributed MLlib
job; the candidate loop on the driver only submits them.
"""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturelab.models import learners, prep


def candidates(grid: dict[str, list]) -> list[dict]:
    """Parameter sets of a grid: the product over parameter names in sorted order, values in the
    order given; the first candidate wins a tied score."""
    names = sorted(grid)
    return [dict(zip(names, values)) for values in itertools.product(*[grid[n] for n in names])]


def params_text(params: dict) -> dict[str, str]:
    return {k: ("None" if v is None else str(v)) for k, v in params.items()}


@dataclass
class SearchResult:
    candidates: list[dict]
    fold_accuracy: list[float]
    best: int
    test_accuracy: float
    model: object = field(repr=False, default=None)


# Model fits submitted at the same time by a search (each is a distributed Spark job).
PARALLEL_FITS = 4


def _fold_score(positioned: DataFrame, numeric: list[str], family: str, params: dict, lo: int, hi: int) -> float:
    train = positioned.where(F.col("position") < lo)
    valid = positioned.where((F.col("position") >= lo) & (F.col("position") < hi))
    return learners.accuracy(learners.score(learners.fit(train, numeric, family, params), valid))


def fold_accuracies(positioned: DataFrame, n: int, numeric: list[str], family: str, cands: list[dict],
                    k: int = 4, parallel: int = PARALLEL_FITS) -> list[float]:
    """Mean validation accuracy of each candidate over the k expanding-window folds, with the
    preprocessing refitted per fold.  Candidate-fold fits are submitted concurrently."""
    tasks = [(i, lo, hi) for i in range(len(cands)) for _, lo, hi in prep.fold_bounds(n, k)]
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        scores = list(pool.map(lambda t: _fold_score(positioned, numeric, family, cands[t[0]], t[1], t[2]), tasks))
    out = []
    for i in range(len(cands)):
        mine = [s for (j, _, _), s in zip(tasks, scores) if j == i]
        out.append(sum(mine) / len(mine) if mine else 0.0)
    return out


def grid_search(train: DataFrame, test: DataFrame, numeric: list[str], family: str,
                grid: dict[str, list], k: int = 4) -> SearchResult:
    """Score every candidate on the folds, refit the best on all training rows and test it."""
    positioned = prep.with_positions(train).persist()
    n = positioned.count()
    cands = candidates(grid)
    scores = fold_accuracies(positioned, n, numeric, family, cands, k)
    best = max(range(len(cands)), key=lambda i: (scores[i], -i))
    model = learners.fit(train, numeric, family, cands[best])
    test_acc = learners.accuracy(learners.score(model, test))
    positioned.unpersist()
    return SearchResult(cands, scores, best, test_acc, model)


def feature_set_search(split: DataFrame, family: str, grid: dict[str, list], k: int = 4,
                       include_odds: bool = False, sets: list[int] | None = None) -> list[tuple[int, SearchResult]]:
    """grid_search for each feature set on its complete rows; sets are never modified."""
    out = []
    for fs in sets or sorted(prep.FEATURE_SETS):
        rows = prep.model_rows(split, fs, include_odds)
        numeric = list(prep.numeric_features(fs, include_odds))
        out.append((fs, grid_search(rows.where(F.col("part") == "train"), rows.where(F.col("part") == "test"),
                                    numeric, family, grid, k)))
    return out


def chosen_set(results: list[tuple[int, SearchResult]]) -> int:
    """Index of the feature set with the top test accuracy; the later set wins ties."""
    return max(range(len(results)), key=lambda i: (results[i][1].test_accuracy, i))
