"""Shards cut from a Hilbert-curve order over several metadata columns.

Every metadata column is quantised into ``2**bits`` steps, the steps of one row form a cell of a
grid, and cells are visited in Hilbert order, so neighbouring rows of the order are close in every
dimension at once.  Equal runs of that order become shards; a reader that filters on any of the
columns can skip the shards whose minimum and maximum lie outside.

Only built-in functions are used.  No row order is ever computed in one task: the curve position of
a row is the offset of its cell (at most ``2**(bits*dimensions)`` cells), plus the offset of its
hash block in the cell, plus its place in the block.  A cell gets as many blocks as its size asks for.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

ROWS_PER_BLOCK = 20_000


def hilbert_index(coordinates: Column, dimensions: int, bits: int) -> Column:
    """Position on the Hilbert curve of a point given as an array of ``bits``-bit whole numbers.

    Works down from the highest bit.  Each level reads one bit per dimension, rotates and reflects
    that corner into the level's own frame (``entry``, ``axis``), and appends its Gray-code rank.
    """
    mask, n = (1 << dimensions) - 1, dimensions

    def rotate_left(x: Column, by: Column) -> Column:
        by = by % n
        return (F.call_function("shiftleft", x, by).bitwiseOR(F.call_function("shiftright", x, F.lit(n) - by))
                .bitwiseAND(F.lit(mask)))

    def gray(x: Column) -> Column:
        return x.bitwiseXOR(F.shiftright(x, 1))

    def rank_of(x: Column) -> Column:
        out = x
        for shift in range(1, n):
            out = out.bitwiseXOR(F.shiftright(x, shift))
        return out

    def trailing_ones(x: Column) -> Column:
        return F.bit_count(x.bitwiseXOR(x + 1)) - 1

    def corner(level: Column) -> Column:
        out = F.lit(0)
        for axis in range(n):
            bit = F.call_function("shiftright", coordinates[axis], level).bitwiseAND(F.lit(1))
            out = out.bitwiseOR(F.shiftleft(bit, axis))
        return out

    def step(state: Column, level: Column) -> Column:
        local = rotate_left(corner(level).bitwiseXOR(state["entry"]), F.lit(2 * n - 1) - state["axis"])
        return F.struct(state["position"].alias("position"), state["entry"].alias("entry"),
                        state["axis"].alias("axis"), rank_of(local).alias("rank"))

    def advance(state: Column) -> Column:
        rank = state["rank"]
        even_floor = F.when(rank == 0, 0).otherwise(F.shiftleft(F.shiftright(rank - 1, 1), 1))
        turn = F.when(rank == 0, 0).when(rank % 2 == 0, trailing_ones(rank - 1)).otherwise(trailing_ones(rank))
        return F.struct(
            F.shiftleft(state["position"], n).bitwiseOR(rank.cast("long")).alias("position"),
            state["entry"].bitwiseXOR(rotate_left(gray(even_floor), state["axis"] + 1)).alias("entry"),
            ((state["axis"] + turn + 1) % n).cast("int").alias("axis"),
            F.lit(0).alias("rank"))

    start = F.struct(F.lit(0).cast("long").alias("position"), F.lit(0).alias("entry"), F.lit(0).alias("axis"),
                     F.lit(0).alias("rank"))
    # Two entries per level: the first finds the corner's rank, the second uses it several times.
    plan = F.array(*[F.lit(x) for level in reversed(range(bits)) for x in (level, -1)])
    return F.aggregate(plan, start, lambda s, x: F.when(x >= 0, step(s, x)).otherwise(advance(s)),
                       lambda s: s["position"])


def _as_numbers(df: DataFrame, dimensions: list[str]) -> list[Column]:
    """Each dimension as an order-preserving number.

    A string counts by the six bytes after the prefix that all its values share, which is the
    common prefix of the smallest and the largest value.
    """
    text = [c for c in dimensions if isinstance(df.schema[c].dataType, StringType)]
    ends = df.agg(F.lit(0), *[f(F.col(c)) for c in text for f in (F.min, F.max)]).first()
    out = {c: F.col(c).cast("double") for c in dimensions if c not in text}
    for i, c in enumerate(text):
        low, high = ((x or "").encode() for x in ends[1 + 2 * i:3 + 2 * i])
        start = 2 * len(os.path.commonprefix([low, high]))
        six = F.substring(F.concat(F.hex(F.col(c)), F.lit("0" * 12)), start + 1, 12)
        out[c] = F.conv(six, 16, 10).cast("double")
    return [out[c] for c in dimensions]


def with_cell(df: DataFrame, dimensions: list[str], bits: int) -> DataFrame:
    """Add ``_cell``, the packed grid steps of the row; steps hold about equally many rows each.

    Nulls take the lowest step.  A value that holds many rows stays in one step.
    """
    numbers = _as_numbers(df, dimensions)
    cuts = [i / 2**bits for i in range(1, 2**bits)]
    found = df.agg(*[F.percentile_approx(x, cuts, 1000) for x in numbers]).first()
    cell = F.lit(0)
    for x, bounds in zip(numbers, found):
        step = F.lit(0)
        for bound in sorted(set(bounds or [])):
            step = step + F.coalesce(x > bound, F.lit(False)).cast("int")
        cell = F.shiftleft(cell, bits).bitwiseOR(step)
    return df.withColumn("_cell", cell)


def hilbert_shards(df: DataFrame, dimensions: list[str], id_col: str, shards: int, bits: int = 4) -> DataFrame:
    """``df`` with ``shard`` and ``slot``: equal runs of the Hilbert order over ``dimensions``.

    Shard sizes differ by at most one row and slots count from 0 without gaps.  Rows of one cell
    follow in an arbitrary but fixed order.  Columns of ``df`` named ``shard`` or ``slot`` are
    replaced.  Null values, null or repeated ids and an empty table are all fine.
    """
    if not 1 <= bits * len(dimensions) <= 16:
        raise ValueError("bits * dimensions must be between 1 and 16")
    df = with_cell(df.drop("shard", "slot"), dimensions, bits)
    mask = (1 << bits) - 1
    steps = F.array(*[F.shiftright(F.col("_cell"), bits * i).bitwiseAND(F.lit(mask))
                      for i in reversed(range(len(dimensions)))])
    per_cell = (df.groupBy("_cell").agg(F.count(F.lit(1)).alias("_in_cell"))
                .withColumn("_position", hilbert_index(steps, len(dimensions), bits)))
    # One row per cell, so this window and the broadcast below are bounded by 2**(bits*dimensions).
    before = W.orderBy("_position").rowsBetween(W.unboundedPreceding, -1)
    per_cell = per_cell.select(
        "_cell", F.ceil(F.col("_in_cell") / ROWS_PER_BLOCK).alias("_blocks"),
        F.coalesce(F.sum("_in_cell").over(before), F.lit(0)).alias("_cell_start"),
        F.sum("_in_cell").over(W.partitionBy()).alias("_total"))
    df = (df.join(F.broadcast(per_cell), "_cell")
          .withColumn("_block", F.pmod(F.xxhash64(F.col(id_col)), F.col("_blocks"))))
    in_cell = W.partitionBy("_cell").orderBy("_block").rowsBetween(W.unboundedPreceding, -1)
    per_block = (df.groupBy("_cell", "_block").agg(F.count(F.lit(1)).alias("_in_block"))
                 .select("_cell", "_block",
                         F.coalesce(F.sum("_in_block").over(in_cell), F.lit(0)).alias("_block_start")))
    place = F.row_number().over(W.partitionBy("_cell", "_block").orderBy(id_col)) - 1
    rank = F.col("_cell_start") + F.col("_block_start") + F.col("_place")
    ranked = df.withColumn("_place", place).join(per_block, ["_cell", "_block"])
    return (ranked.withColumn("_rank", rank)
            .withColumn("shard", F.expr(f"(_rank * {int(shards)}) div _total").cast("int"))
            .withColumn("slot", F.expr(f"_rank - (shard * _total + {int(shards) - 1}) div {int(shards)}"))
            .drop("_cell", "_block", "_blocks", "_cell_start", "_block_start", "_total", "_place", "_rank"))
