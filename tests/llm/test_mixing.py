"""Mixing made-up sources: targets by hand, and a mix put together again word by word."""

from collections import Counter

import numpy as np
import pytest

from fixturelab.llm import mixing
from fixturelab.llm.tables import ROW


def test_shares_stop_at_three_times_a_source():
    got = {s.source: s.target for s in mixing.shares({"b": 500, "a": 10, None: 90, "c": 400})}
    # a, b, c and null weigh 5, 2, 1 and 5; a stops at 30, null at 270, and b and c share 700 by 2 to 1.
    assert got["a"] == 30 and got[None] == 270 and got["b"] == pytest.approx(1400 / 3) and got["c"] == pytest.approx(700 / 3)
    assert mixing.shares({}) == [] and mixing.shares({"a": 0})[0].target == 0


@pytest.mark.parametrize("n", [1, 2, 3, 100, 1025])
def test_slots_are_permuted(n):
    orders = [mixing.permuted(np.arange(n), n, np.full(n, key)) for key in (1, 2)]
    assert all(sorted(o) == list(range(n)) for o in orders) and (n < 100 or list(orders[0]) != list(orders[1]))


def _docs(spark):
    texts = [(i, " ".join(f"d{i}w{k}" for k in range(i * 7 % 50)), "big") for i in range(200)]
    texts += [(1000, "\n one  two\tthree ", "small"), (1001, None, "small"), (1002, " \t", "small"), (1003, "a b", None),
              (1004, "long " * 3000, "mid"), (5, "same id", "mid"), (None, "no id", "mid"), (None, "no id", "mid")]
    return spark.createDataFrame([(*t, 7) for t in texts], "doc_id long, text string, source string, size int").repartition(3)


def test_every_source_gives_its_target_word_by_word(spark):
    docs = _docs(spark)
    made = mixing.mix(docs, block_words=16, shard_blocks=20)
    words = {getattr(r, ROW): (r.text or "").split() for r in made.texts.collect()}
    rows = {getattr(r, ROW): r for r in made.documents.collect()}
    assert len(rows) == docs.count() and all(r.size == len(words[k]) for k, r in rows.items())
    pieces = made.with_words().collect()
    taken, by_source = Counter(), Counter()
    for p in pieces:
        mine = words[getattr(p, ROW)][p.first_word:p.first_word + p.n_words]
        assert p.words.split(" ") == mine and p.n_words == len(mine)
        taken.update((getattr(p, ROW), p.first_word + k) for k in range(p.n_words))
        by_source[rows[getattr(p, ROW)].source] += p.n_words
    assert max(taken.values()) <= 3
    assert by_source == {r.source: round(r.target) for r in rows.values() if round(r.target)}
    filled = Counter((p.shard, p.place, p.source_no, p.block) for p in pieces)
    blocks = Counter(shard for shard, *_ in filled)
    assert len(blocks) > 10 and max(blocks.values()) - min(blocks.values()) <= 2
    assert sorted(map(tuple, pieces)) == sorted(map(tuple, mixing.mix(docs, block_words=16, shard_blocks=20).with_words().collect()))


def test_an_empty_table_gives_an_empty_mix(spark):
    made = mixing.mix(_docs(spark).limit(0))
    assert made.documents.isEmpty() and made.pieces.isEmpty()
