"""Hard negatives: rows of other labels that score almost as high as an anchor's best rows of its own.

Scores are inner products of whole numbers, so they are exact and ties are real.  Every row's angles
to a few reference directions are stored.  By the triangle inequality they bound its angle to any
anchor, and so, times the norms, its score.  Rows are sorted by angle and scored in tiles; a tile is
scored for those anchors only whose wanted scores its bounds reach.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixturelab.llm.tables import ROW, materialise, with_row_key

# A component x counts as floor(SCALE * x).
SCALE = 256
REFERENCES = 8
# Reference directions are picked from this many rows at most.
SAMPLE_ROWS = 1024
TILE_ROWS = 256
# Anchors, and rows, that one task compares; and the number of tasks from which blocks grow.
BLOCK_ROWS = (2048, 65536)
TASKS = 2000
# Largest numbers of a task's block, in components.
BLOCK_NUMBERS = 16_000_000
# Rounding errors of a stored angle stay far below this.
ANGLE_SLACK = 1e-5
WIDEST = 2 ** 62

CODED = f"{ROW} long, id string, label string, anchor boolean, vector array<double>, norm double, angles array<float>"
FOUND = "anchor long, positive long, positive_score long, score long, found long"


def whole_numbers(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """The vectors as rows of whole numbers; shorter ones are filled up with zeros."""
    lengths = np.fromiter(map(len, vectors), int, len(vectors))
    width = max(width, lengths.max(initial=0))
    if (lengths == width).all() and width:
        stacked = np.stack(vectors.to_numpy()).astype(float)
    else:
        stacked = np.zeros((len(vectors), width))
        for row, vector in zip(stacked, vectors):
            row[:len(vector)] = vector
    return np.floor(SCALE * stacked)


def angles_to(references: np.ndarray, rows: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Angle of every row to every unit reference; a zero row counts as at a right angle."""
    return np.arccos(np.clip(rows @ references.T / np.where(norms > 0, norms, 1)[:, None], -1, 1))


def spread_directions(sample: np.ndarray, wanted: int = REFERENCES) -> np.ndarray:
    """Up to ``wanted`` unit rows of ``sample``, each as far as possible from those before it."""
    norms = np.linalg.norm(sample, axis=1)
    units = sample[norms > 0] / norms[norms > 0, None]
    chosen = units[:1]
    while 0 < len(chosen) < min(wanted, len(units)):
        chosen = np.vstack([chosen, units[(units @ chosen.T).max(axis=1).argmin()]])
    return chosen


def score_bounds(angles: np.ndarray, norms: np.ndarray, tile_angles: np.ndarray,
                 tile_norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each anchor with any row of a tile, widened beyond rounding errors."""
    if not angles.shape[1]:
        return np.full(len(norms), -np.inf), np.full(len(norms), np.inf)
    low, high = tile_angles.min(axis=0), tile_angles.max(axis=0)
    nearest = np.maximum(angles - high, low - angles).max(axis=1) - ANGLE_SLACK
    furthest = np.minimum(angles + high, 2 * math.pi - angles - low).min(axis=1) + ANGLE_SLACK
    cosines = np.cos(np.clip(furthest, 0, math.pi)), np.cos(np.clip(nearest, 0, math.pi))
    least, most = (np.stack([c * norms * n for n in (tile_norms.min(), tile_norms.max())]) for c in cosines)
    slack = 1 + 1e-9 * norms * tile_norms.max()
    return least.min(axis=0) - slack, most.max(axis=0) + slack


def exact_kind(largest: float) -> type:
    """The fastest number type in which inner products up to ``largest`` are exact."""
    return np.float32 if largest < 2 ** 24 else np.float64 if largest < 2 ** 53 else np.int64


def best(query: np.ndarray, score: np.ndarray, key: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` highest scores of each query, ties by smaller key."""
    order = np.lexsort((key, -score, query))
    starts = np.flatnonzero(np.diff(query[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[place < n]


def search(anchors: pd.DataFrame, rows: pd.DataFrame, low: np.ndarray, high: np.ndarray, same_label: bool,
           n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``n`` best rows in each of an anchor's score windows: query number, score and row key.

    ``low`` and ``high`` (inclusive) have a row per anchor and a column per window; query numbers
    count windows row by row.
    """
    width = max(max(map(len, anchors["vector"])), max(map(len, rows["vector"])))
    row_angles = np.stack(rows["angles"].to_numpy()).astype(float)
    if row_angles.shape[1]:
        order = np.lexsort((row_angles.min(axis=1), row_angles.argmin(axis=1)))
        rows, row_angles = rows.iloc[order], row_angles[order]
    left, right = whole_numbers(anchors["vector"], width), whole_numbers(rows["vector"], width)
    angles = np.stack(anchors["angles"].to_numpy()).astype(float)
    norms, row_norms = anchors["norm"].to_numpy(), rows["norm"].to_numpy()
    labels = pd.factorize(pd.concat([anchors["label"], rows["label"]]))[0]
    own, other = labels[:len(anchors)], labels[len(anchors):]
    keys, anchor_keys = rows[ROW].to_numpy(), anchors[ROW].to_numpy()
    low, windows = low.copy(), low.shape[1]
    kept = [np.empty(0, np.int64)] * 3
    for start in range(0, len(rows), TILE_ROWS):
        tile = slice(start, start + TILE_ROWS)
        least, most = score_bounds(angles, norms, row_angles[tile], row_norms[tile])
        asked = np.flatnonzero(((most[:, None] >= low) & (least[:, None] <= high) & (low <= high)).any(axis=1))
        if not len(asked):
            continue
        largest = norms[asked].max() * row_norms[tile].max() + 1
        kind = exact_kind(largest)
        scores = left[asked].astype(kind) @ right[tile].astype(kind).T
        # No score lies beyond these ends, and within them a window's bounds are exact in any type.
        ends = int(min(largest, WIDEST)) + 1
        lows, highs = (np.clip(x[asked], -ends, ends).astype(kind) for x in (low, high))
        hit = (scores >= lows.min(axis=1)[:, None]) & (scores <= highs.max(axis=1)[:, None])
        hit &= (own[asked][:, None] == other[tile][None, :]) == same_label
        i, j = np.nonzero(hit)
        apart = anchor_keys[asked[i]] != keys[start + j]
        i, j = i[apart], j[apart]
        score = scores[i, j]
        inside = (score[:, None] >= lows[i]) & (score[:, None] <= highs[i])
        hits, window = np.nonzero(inside)
        new = asked[i[hits]] * windows + window, score[hits].astype(np.int64), keys[start + j[hits]]
        kept = [np.concatenate(x) for x in zip(kept, new)]
        top = best(*kept, n)
        kept = [x[top] for x in kept]
        # A window that is full only takes what reaches its last place.
        query, counts = np.unique(kept[0], return_counts=True)
        last = np.cumsum(counts)[counts == n] - 1
        low.reshape(-1)[query[counts == n]] = kept[1][last]
    return tuple(kept)


def part_of(score: np.ndarray, share: tuple[int, int]) -> np.ndarray:
    """``share`` (numerator, denominator) of whole scores, rounded down, without overflow."""
    over, under = share
    return score // under * over + score % under * over // under


def _coded(rows: DataFrame, references: np.ndarray) -> DataFrame:
    """Every row with its norm and its angles to the references."""

    def code(batches):
        for batch in batches:
            numbers = whole_numbers(batch["vector"], references.shape[1])
            norms = np.linalg.norm(numbers, axis=1)
            wide = np.pad(references, ((0, 0), (0, numbers.shape[1] - references.shape[1])))
            batch["norm"], batch["angles"] = norms, list(angles_to(wide, numbers, norms))
            yield batch

    return rows.mapInPandas(code, CODED)


def _blocks(anchors: int, rows: int, width: int) -> int:
    """Rows of a block: enough tasks while the table is small, few copies of each row when it is large."""
    least, most = BLOCK_ROWS
    return max(1, min(max(least, min(most, math.isqrt(anchors * rows // TASKS))), BLOCK_NUMBERS // max(1, width)))


def mine_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 3, lowest: tuple[int, int] = (1, 2),
                   highest: tuple[int, int] = (19, 20)) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the ``negatives`` best
    rows of other labels that score from ``lowest`` to ``highest`` of the positive's score.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.  Higher scores come first, ties by smaller id, null ids last.

    Rows without a label or a vector, with a null or infinite component or NaN, or so long that a score
    could exceed 64 bits take no part.  Shorter vectors are filled up with zeros.  A row that repeats
    an id, or the whole row, is a row of its own.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fits = F.aggregate("vector", F.lit(0.0), lambda total, x: total + (F.abs(x) * SCALE + 1) * (F.abs(x) * SCALE + 1))
    plain = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                           F.col(label_col).cast("string").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = with_row_key(plain.where(F.col("label").isNotNull() & F.col("vector").isNotNull() & usable)
                        .where(fits < WIDEST), "id", "vector")
    sample = rows.select("vector").orderBy(F.xxhash64(ROW)).limit(SAMPLE_ROWS).toPandas()
    references = spread_directions(whole_numbers(sample["vector"])) if len(sample) else np.empty((0, 0))
    total, asked, width = rows.agg(F.count(F.lit(1)), F.count_if("anchor"), F.max(F.size("vector"))).first()
    side = _blocks(asked, total, width or 0)
    slices, blocks = -(-total // side) or 1, -(-asked // side) or 1
    coded = _coded(rows.select(ROW, F.col("id").cast("string").alias("id"), "label", "anchor", "vector", F.lit(0.0).alias("norm"),
                               F.array().cast("array<float>").alias("angles")), references)
    # A slice holds rows near one reference, and the row key splits a vector that very many rows share.
    near = F.array_min("angles")
    coded = materialise(coded.repartitionByRange(slices, F.array_position("angles", near), near, ROW).withColumn("slice", F.spark_partition_id()), "angles")
    slices = (coded.agg(F.max("slice")).first()[0] or 0) + 1
    ids = coded.select(ROW, F.col("id").cast(vectors.schema[id_col].dataType).alias("id"))
    coded = coded.drop("id")
    # The two sides of a comparison need columns of their own.
    anchors = coded.where("anchor").select(*[F.col(c).alias(c) for c in coded.columns if c != "slice"]).withColumn("block", F.pmod(F.xxhash64(ROW), F.lit(blocks)).cast("int"))
    everything = coded.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("block", "slice")

    def compared(asking: DataFrame, find) -> DataFrame:
        asking = asking.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
        return asking.groupBy("block", "slice").cogroup(everything).applyInPandas(find, FOUND)

    def best_of_own(asking: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or rows.empty:
            return pd.DataFrame(columns=["anchor", "positive", "positive_score", "score", "found"], dtype="int64")
        ends = np.full((len(asking), 1), WIDEST)
        query, score, key = search(asking, rows, -ends, ends, True, positives)
        return pd.DataFrame({"anchor": asking[ROW].to_numpy()[query], "positive": 0, "positive_score": 0,
                             "score": score, "found": key})

    def best_of_others(asking: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or rows.empty:
            return best_of_own(asking, rows)
        reached, partner = np.full((len(asking), positives), -1), np.zeros((len(asking), positives), np.int64)
        for i, (scores, keys) in enumerate(zip(asking["scores"], asking["keys"])):
            reached[i, :len(scores)], partner[i, :len(keys)] = scores, keys
        low, high = -part_of(-reached, lowest), part_of(reached, highest)
        query, score, key = search(asking, rows, low, high, False, negatives)
        return pd.DataFrame({"anchor": asking[ROW].to_numpy()[query // positives], "positive": partner.reshape(-1)[query],
                             "positive_score": reached.reshape(-1)[query], "score": score, "found": key})

    first = Window.partitionBy("anchor").orderBy(F.desc("score"), "found")
    own = (compared(anchors, best_of_own).withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives)
           .groupBy(F.col("anchor").alias(ROW)).agg(F.collect_list("score").alias("scores"), F.collect_list("found").alias("keys")))
    pairs = compared(anchors.join(own, ROW), best_of_others)
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "found")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    for key, name in (("anchor", "anchor_id"), ("positive", "positive_id"), ("found", "negative_id")):
        ranked = ranked.join(ids.select(F.col(ROW).alias(key), F.col("id").alias(name)), key)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                         F.col("score").alias("negative_score"))
