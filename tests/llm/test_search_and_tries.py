"""Hard negatives, the conversation trie and repeated windows against plain versions.

All vectors, chat turns and texts are made up for these tests.
"""

import hashlib
import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import hard_negatives, prefix_trie, substring_dedup

VECTORS = "vec_id long, label string, embedding array<double>, id string, score int"


def mined(rows, anchors, positives=5, negatives=10):
    out = []
    usable = [r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[2])]
    usable = [(i, label, [math.floor(256 * x) for x in e]) for i, label, e in usable]
    for a, label, e in usable:
        if a not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(e, v)), i, lab) for i, lab, v in usable if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [s for s in scored if s[2] != label and -30 * p <= -100 * s[0] <= -90 * p][:negatives]
            out += [(a, i, rank, j, -p, -s) for rank, (s, j, _) in enumerate(inside, 1)]
    return sorted(out)


def test_hard_negatives_equal_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    rng = np.random.default_rng(3)
    middle = rng.normal(size=(4, 6))
    rows = [(i, "ab"[i % 2] if i % 3 else "c", [float(x) for x in middle[i % 4] + rng.normal(size=6) * (i % 5) / 4]) for i in range(400)]
    rows += [(i, "b", rows[7][2]) for i in range(400, 520)]  # many copies of one vector
    rows += [(520, None, [1.0] * 6), (521, "a", None), (522, "a", [None, 1.0]), (523, "a", [float("nan")] * 6), (524, "a", [float("inf")] * 6), (525, "c", [2.0, 1.0]), (526, "c", [])]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], VECTORS)
    anchors = set(range(0, 530, 25))
    got = hard_negatives.mine(df, df.filter("vec_id % 25 = 0"))
    want = mined([(i, label, None if e is None else e + [0.0] * (6 - len(e))) for i, label, e in rows], anchors)
    assert sorted(map(tuple, got.collect())) == want
    assert hard_negatives.mine(df.limit(0), df.limit(0)).collect() == []


def test_vectors_are_read_without_an_object_for_each_component():
    rows = [[float(i + j) for j in range(64 - i % 3)] for i in range(2000)] + [[]]
    column = pa.chunked_array([pa.array(rows[:700]), pa.array(rows[600:])[100:]])
    tracemalloc.start()
    got = hard_negatives._matrix(column, 64)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [list(r) for r in got] == [r + [0.0] * (64 - len(r)) for r in rows]
    assert most < 2 * got.nbytes
    assert hard_negatives._matrix(column[:0], 64).shape == (0, 64)


def test_trie_counts_shared_prefixes(spark):
    rows = [
        (1, 0, "user", "hi"), (1, 1, "assistant", "ho"),
        (2, 0, "user", "hi"), (2, 1, "assistant", "ho"), (2, 2, "user", "éé"),
        (3, 0, "user", "hi"), (4, None, "user", "hi"), (4, 0, None, None), (4, 0, None, None), (None, 0, "user", "lost"),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, path string")
    known = spark.createDataFrame([(1,), (9,), (9,), (None,)], "conv_id long")

    def ids(*x):
        return hashlib.sha256(",".join(map(str, x)).encode()).hexdigest()

    want = {
        (1, 0, None, 5, 1, 2, 6 + 2, ids(9)),
        (1, 1, 1, 4, 2, 2, 6 + 2, ids(3)),
        (1, 2, 1, 2, 1, 1, 2, ids(1)),
        (2, 3, 1, 1, 0, 1, 0, ids(2)),
        (4, 2, 1, 1, 1, 1, 0, ids()),
        (4, 3, 4, 1, 0, 1, 0, ids(4)),
    }
    assert {tuple(r) for r in prefix_trie.build(turns, known).collect()} == want
    assert prefix_trie.build(turns.limit(0)).collect() == []


def test_long_conversations_cost_few_levels(spark):
    # Two part after 70 of 90 turns, a third has one turn.
    rows = [(c, t, "user", f"{t}" if t < 70 or t == 80 else f"{c} {t}") for c in (5, 6) for t in range(90)] + [(7, 0, "user", "0")]
    got = {(r.depth, r.conv_id): tuple(r) for r in prefix_trie.build(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert len(got) == 1 + 70 + 2 * 20
    saved = sum(len(str(t)) for t in range(70)) + 1
    assert got[0, 5][2:7] == (None, 3, 1, 2, saved)
    assert got[1, 5][2:7] == (5, 3, 1, 2, saved)
    assert got[70, 5][2:7] == (5, 2, 2, 2, 2)
    assert got[71, 6][2:7] == (5, 1, 1, 1, 0)
    assert got[90, 6][2:7] == (6, 1, 0, 1, 0)


def test_ids_of_a_node_are_hashed_over_batches(spark):
    turns = spark.range(25_000).selectExpr("id conv_id", "0L turn", "'user' role", "'hello' text")
    leaf = prefix_trie.build(turns).filter("depth = 1").first()
    assert (leaf.n_convs, leaf.ends_sha256) == (25_000, hashlib.sha256(",".join(map(str, range(25_000))).encode()).hexdigest())


def without_repeats(rows, n):
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = set()
        for s in range(len(words) - n + 1):
            window = tuple(words[s : s + n])
            if window in seen:
                gone.update(range(s, s + n))
            seen.add(window)
        out[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    return out


@pytest.mark.parametrize("crowd", [1000, 3])
def test_repeated_windows_go(spark, monkeypatch, crowd):
    monkeypatch.setattr(substring_dedup, "CROWD", crowd)
    monkeypatch.setattr(substring_dedup, "SHARD_PIECES", 50)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(30)] + ["é", "日本"]
    common = [rng.choice(words) for _ in range(25)]
    rows = []
    for i in range(150):
        body = [rng.choice(words) for _ in range(rng.randrange(60))]
        at = rng.randrange(len(body) + 1)
        part = common[rng.randrange(4) : 25 - rng.randrange(4)] if i % 3 else []
        rows.append((i, " ".join(body[:at] + part + body[at:])))
    rows += [(150, None), (151, ""), (152, "a " * 100), (153, "a\tb\n" * 60), (154, rows[3][1]), (155, rows[3][1]), (156, "a\u00a0b " * 20)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, key string, n int")
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in substring_dedup.deduplicate(df, 12).collect()}
    assert got == without_repeats(rows, 12)
    assert substring_dedup.deduplicate(df.limit(0)).collect() == []


def test_rows_that_share_an_id(spark):
    text = " ".join(map(str, range(40)))
    rows = [(1, text), (1, text), (1, text + " more"), (None, text), (None, None)]
    got = substring_dedup.deduplicate(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 5
    assert sum(r.n_removed for r in got if r.doc_id is None) == 0
    assert sum(r.n_words - r.n_removed for r in got if r.doc_id == 1) in (41, 81)
