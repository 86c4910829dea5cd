"""The prefix trie of conversations: which opening turns are shared, by how many, and what sharing saves.

This is a burst trie.  All conversations start in containers below the root, by first turn.  A
container over ``CONTAINER_TURNS`` turns bursts: its top becomes a head of the trie, and the
conversations go on, by next turn, to containers below it.  How much would lie below any prefix is
counted at once, so all containers burst in one pass however deep it goes.  Those that remain are
sorted and swept into nodes, many to a task; heads then add up what lies below them.

A prefix is known by an exclusive-or of hashes of its turns and their places, 128 bits in all, which
can be built piece by piece for a conversation of any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixturelab.llm.mixing import word_count
from fixturelab.llm.tables import materialise

CONTAINER_TURNS = 4096
# Turns of one conversation that are handled together.
STRETCH = 4096
# Characters of a turn's digest.
DIGEST = 32
NODE = ["depth", "p1", "p2"]
SWEPT = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, is_node boolean, is_top boolean, up1 long, up2 long")
BATCH_ROWS = 20_000


def numbered(turns: DataFrame) -> DataFrame:
    """``turns`` with ``position``, the place of each in its conversation from 1.

    The order is by ``turn``, null first, then by ``role`` and ``text``.  Rows without ``conv_id``
    belong to no conversation and are left out.
    """
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    dealt = turns.where(F.col("conv_id").isNotNull()).repartitionByRange("conv_id", *order)
    dealt = materialise(dealt.withColumn("_part", F.spark_partition_id()), "turns")
    counts = dealt.groupBy("conv_id", "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy("conv_id").orderBy("_part")) - F.col("_n")
    # Only a conversation that a part continues from the one before has such a row: one per part.
    continued = F.broadcast(counts.select("conv_id", "_part", earlier.alias("_before")).where("_before > 0"))
    place = F.row_number().over(Window.partitionBy("conv_id", "_part").orderBy(*order))
    return dealt.withColumn("position", place).join(continued, ["conv_id", "_part"], "left").withColumn(
        "position", F.col("position") + F.coalesce("_before", F.lit(0))).drop("_part", "_before")


def running(rows: DataFrame, place: Column, values: list[str], total: Callable, add: Callable) -> DataFrame:
    """``rows`` with each of ``values`` totalled over its conversation up to and with ``place``.

    Stretches of a long conversation are totalled by different tasks.  ``length`` counts its rows.
    """
    rows = rows.withColumn("_place", place).withColumn("_stretch", F.floor(F.col("_place") / STRETCH))
    whole = rows.groupBy("conv_id", "_stretch").agg(*[total(v).alias(f"_{v}") for v in values], F.count(F.lit(1)).alias("_n"))
    of_conversation = Window.partitionBy("conv_id")
    before = of_conversation.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    whole = whole.select("conv_id", "_stretch", *[F.coalesce(total(f"_{v}").over(before), F.lit(0)).alias(f"_{v}") for v in values],
                         F.sum("_n").over(of_conversation).alias("length"))
    so_far = Window.partitionBy("conv_id", "_stretch").orderBy("_place")
    own = rows.select("*", *[total(v).over(so_far).alias(f"_own_{v}") for v in values]).drop(*values)
    return own.join(whole, ["conv_id", "_stretch"]).select(
        *[c for c in rows.columns if c not in values and not c.startswith("_")], "length",
        *[add(F.col(f"_own_{v}"), F.col(f"_{v}")).alias(v) for v in values])


def step(depth: Column, turn: Column) -> list[Column]:
    """What a turn at a depth adds to both halves of its prefix's key."""
    return [F.xxhash64(depth, turn), F.xxhash64(turn, depth)]


def prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with its digest, its words and the key of the prefix that it ends (``NODE``)."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select("conv_id", F.col("position").cast("long").alias("depth"), turn.alias("turn"), word_count(text).alias("words"))
    p1, p2 = step(F.col("depth"), F.col("turn"))
    return running(rows.withColumn("p1", p1).withColumn("p2", p2), F.col("depth") - 1, ["p1", "p2"], F.bit_xor,
                   lambda own, before: own.bitwiseXOR(before))


def with_parent(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the two key halves ``up1`` and ``up2`` of the prefix one turn shorter."""
    s1, s2 = step(F.col("depth"), F.col("turn"))
    return nodes.withColumn("up1", F.col("p1").bitwiseXOR(s1)).withColumn("up2", F.col("p2").bitwiseXOR(s2))


@dataclass
class _Open:
    """A node whose conversations are still being read."""

    words: int
    n: int = 0
    conv: int | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    waiting: list[tuple] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)

    def take(self, n: int, conv: int) -> None:
        self.n += n
        self.conv = conv if self.conv is None else min(self.conv, conv)


def shared_turns(a: str, b: str) -> int:
    """Number of leading turns that two paths of digests share."""
    if b.startswith(a):
        return len(a) // DIGEST
    at = 0
    while a[at:at + DIGEST] == b[at:at + DIGEST]:
        at += DIGEST
    return at // DIGEST


class _Sweep:
    """Builds the nodes of containers from their sorted conversations, which arrive one by one."""

    def __init__(self) -> None:
        self.path, self.top, self.nodes, self.rows = "", None, [], []

    def close(self, left: int) -> None:
        """Finish all open nodes but the first ``left``; a row waits until its parent's id is known."""
        while len(self.nodes) > left:
            node, (depth, up1, up2) = self.nodes.pop(), self.top
            depth += len(self.nodes)
            node.saved += (node.n - 1) * node.words
            node.leaves = node.leaves or 1
            self.rows += [(conv, d, node.conv, *rest) for conv, d, _, *rest in node.waiting]
            self.rows += [(conv, depth, node.conv, 0, 0, 0, 0, False, False, 0, 0) for conv in node.ends]
            row = node.conv, depth, 0, node.n, node.children, node.leaves, node.saved, True, not self.nodes, up1, up2
            if self.nodes:
                parent = self.nodes[-1]
                parent.take(node.n, node.conv)
                parent.children, parent.leaves, parent.saved = parent.children + 1, parent.leaves + node.leaves, parent.saved + node.saved
                parent.waiting.append(row)
            else:
                self.rows.append(row)

    def add(self, top: tuple, path: str, words: list[int], conv: int) -> None:
        same = shared_turns(self.path, path) if top == self.top else 0
        self.close(same)
        self.top, self.path = top, path
        self.nodes += [_Open(int(w)) for w in words[same:]]
        self.nodes[-1].take(1, conv)
        self.nodes[-1].ends.append(conv)


def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of sorted containers (``is_node``), and for each conversation the node where it ends.

    In a row of the second kind ``conv_id`` is the conversation and ``parent_conv_id`` its node's id.
    """
    columns = [c.split()[0] for c in SWEPT.split(", ")]
    state = _Sweep()
    for batch in batches:
        tops = zip(batch["depth"], batch["up1"], batch["up2"])
        for top, path, words, conv in zip(tops, batch["path"], batch["words"], batch["conv_id"]):
            state.add(top, path, words, conv)
            if len(state.rows) >= BATCH_ROWS:
                yield pd.DataFrame(state.rows, columns=columns)
                state.rows = []
    state.close(0)
    yield pd.DataFrame(state.rows, columns=columns)


def containers(rows: DataFrame) -> DataFrame:
    """The rest of each conversation below the heads, sorted so that a container's rows and equal
    openings stand together.  No rest is longer than a container may be."""
    turns = F.array_sort(F.collect_list(F.struct("depth", "turn", "words")))
    first = F.min_by(F.struct("depth", "up1", "up2", "turn"), "depth")
    rest = with_parent(rows).groupBy("conv_id").agg(turns.alias("turns"), first.alias("first"))
    rest = rest.select("conv_id", "first.depth", "first.up1", "first.up2", F.col("first.turn").alias("turn"),
                       F.array_join("turns.turn", "").alias("path"), F.col("turns.words").alias("words"))
    return rest.repartition("depth", "up1", "up2", "turn").sortWithinPartitions("depth", "up1", "up2", "path").drop("turn")


@dataclass(frozen=True)
class Trie:
    """``nodes`` by ``conv_id`` (their smallest conversation) and ``depth``; ``ends``: for each
    conversation, in ``member``, the node that holds all of it."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, container_turns: int = CONTAINER_TURNS) -> Trie:
    """The trie of all conversations in ``turns`` (``conv_id``, ``position`` from 1 without gaps, ``role``, ``text``).

    ``conversations`` (``conv_id``) names those that may have no turn; they end at the root.  Turns are
    equal if role and text are, null counting as empty.  A node has ``conv_id``, ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without
    children below it, or itself) and ``saved_tokens``: words that need not be read again if each
    node of its subtree is read once.  Other columns are ignored; no conversation gives no node.
    """
    rows = materialise(prefixes(turns), "prefixes")
    everyone = rows.where("depth = 1").select("conv_id")
    silent = turns.select("conv_id").limit(0)
    if conversations is not None:
        silent = conversations.select("conv_id").where(F.col("conv_id").isNotNull()).distinct().join(everyone, "conv_id", "left_anti")
    root = everyone.union(silent).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    below = rows.groupBy(*NODE).agg(F.sum(F.col("length") - F.col("depth") + 1).alias("turns"), F.min("conv_id").alias("conv_id"),
                                    F.count(F.lit(1)).alias("n_convs"), F.first("turn").alias("turn"), F.first("words").alias("words"))
    heads = materialise(with_parent(below.where(F.col("turns") > container_turns)), "heads")
    swept = materialise(containers(rows.join(heads.select(*NODE), NODE, "left_anti")).mapInPandas(sweep, SWEPT), "swept")
    tops = swept.where("is_node and is_top")

    # Each head's and container's own part counts for all heads above it: those of any conversation in it.
    inside = rows.join(heads.select(*NODE), NODE, "left_semi")
    children = tops.select("depth", "up1", "up2").union(heads.select("depth", "up1", "up2")).groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("up1").alias("p1"), F.col("up2").alias("p2")).agg(F.count(F.lit(1)).alias("n_children"))
    heads = heads.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    saved = ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")
    parts = tops.select("conv_id", (F.col("depth") - 1).alias("depth"), "n_leaves", "saved_tokens").union(
        heads.select("conv_id", "depth", (F.col("n_children") == 0).cast("long"), saved))
    nothing = [F.lit(0).cast("long").alias(c) for c in ("n_leaves", "saved_tokens")]
    both = parts.where("depth > 0").withColumn("p1", F.lit(None).cast("long")).withColumn("p2", F.col("p1")).unionByName(
        inside.select("conv_id", *NODE, *nothing))
    sums = running(both, -F.col("depth"), ["n_leaves", "saved_tokens"], F.sum, lambda own, before: own + before)
    sums = sums.where(F.col("p1").isNotNull()).groupBy(*NODE).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    # The root's id is one number, so the many nodes right below it need no join.
    root_id = root.first()["conv_id"]
    values = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    upper = heads.join(sums, NODE).select("conv_id", "depth", "up1", "up2", *values).unionByName(
        tops.select("conv_id", "depth", "up1", "up2", *values))
    ids = heads.select((F.col("depth") + 1).alias("depth"), F.col("p1").alias("up1"), F.col("p2").alias("up2"),
                       F.col("conv_id").alias("parent_conv_id"))
    first_level = upper.where("depth = 1").withColumn("parent_conv_id", F.lit(root_id).cast("long"))
    upper = first_level.unionByName(upper.where("depth > 1").join(ids, ["depth", "up1", "up2"]))
    # One row for each of its numbers, and then one row for all.
    none = F.lit(None).cast("long").alias("conv_id")
    root = root.select("conv_id", "n_convs", F.lit(0).cast("long").alias("n_children"), *nothing).unionByName(
        upper.where("depth = 1").agg(F.count(F.lit(1)).alias("n_children")).select(none, F.lit(0).cast("long").alias("n_convs"), "n_children", *nothing)
    ).unionByName(parts.select(none, *[F.lit(0).cast("long").alias(c) for c in values[:2]], "n_leaves", "saved_tokens"))
    root = root.agg(F.min("conv_id").alias("conv_id"), *[F.sum(v).alias(v) for v in values]).where("n_convs > 0").select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children",
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), "saved_tokens")
    keys = ["conv_id", "depth", "parent_conv_id"]
    nodes = root.union(upper.select(*keys, *values)).union(swept.where("is_node and not is_top").select(*keys, *values))
    ends = swept.where("not is_node").select(F.col("conv_id").alias("member"), F.col("parent_conv_id").alias("conv_id"), "depth")
    at_heads = inside.where("depth = length").select(F.col("conv_id").alias("member"), *NODE).join(heads.select(*NODE, "conv_id"), NODE)
    at_root = silent.select(F.col("conv_id").alias("member"), F.lit(root_id).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"))
    return Trie(nodes, ends.unionByName(at_heads.select("member", "conv_id", "depth")).unionByName(at_root))


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids, in ascending order and joined by commas, of the conversations that end at
    each node (``conv_id`` and ``depth``).

    Ids are joined in stretches first, so a node where very many end is hashed from few long pieces.
    """
    joined = F.array_join(F.transform(F.array_sort(F.collect_list("member")), lambda m: m.cast("string")), ",")
    pieces = ends.groupBy("conv_id", "depth", F.floor(F.col("member") / STRETCH).alias("stretch")).agg(joined.alias("ids"))
    pieces = pieces.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "stretch").drop("stretch")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for conv, depth, ids in zip(batch["conv_id"], batch["depth"], batch["ids"]):
                if (conv, depth) == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (conv, depth), hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame(done, columns=["conv_id", "depth", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["conv_id", "depth", "ends_sha256"])

    return pieces.mapInPandas(digest, "conv_id long, depth long, ends_sha256 string")
