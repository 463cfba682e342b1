"""Score texts with a bigram model held in a log-frequency Bloom filter.

Words and word pairs of the training texts are counted exactly, as 64-bit hashes. Tasks count
what they read first and send each block of the hash range as one packed row, so the counts
are merged block by block, and a frequent word costs no more than a rare one.

The filter stores a count as its level, of which there are two for each doubling; counts up to
three have a level each. It holds one entry for each level up to that of the count. A lookup
probes level after level until one is missing; the last one found stands for the mean of its
counts. The words that follow a word therefore have shares that add up to one, but for that
rounding. Tasks hold the whole filter, and interpolate the pair's relative frequency with that
of the word. The filter takes BITS_PER_ENTRY for every entry and so grows with the training
texts, up to MAX_FILTER_BYTES. From there on it holds only the higher levels, and the counts of
pairs that it doesn't have are looked up.

The unigram baseline is exact at any size. Tasks know the counts of a fixed number of frequent
words and look up the others. To look up, a task asks once for every distinct key in a slice of
documents. The questions meet the counts block by block, and the answers meet their slice again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import WordHashes, mix, slices, texts
from marquee.operators.graph import materialize

BITS_PER_ENTRY = 10
PROBES = 3
MAX_FILTER_BYTES = 256 << 20
FREQUENT_WORDS = 1 << 17
# Weight of the pair's relative frequency against that of the word alone.
PAIR_WEIGHT = 0.6
# A task sends its counts on when it holds this many tokens.
HELD_TOKENS = 3_000_000
# Tasks score slices of about this many bytes of text.
SLICE_BYTES = 3 << 20

# Levels of 64-bit counts.
MOST_LEVELS = 126

_END, _START = np.uint64(0x5BD1E995A1B2C3D4), np.uint64(0x27D4EB2F165667C5)
_WORDS, _PAIRS = 0, 1
_TWIST = np.uint64(0x9E3779B97F4A7C15)


def _tokens(text: bytes, hashes: WordHashes) -> np.ndarray:
    """Hashes of the lower-cased words and the end of the text."""
    return np.append(hashes.array(text.lower().split()), _END)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """The hash of each token with the one before it."""
    before = np.concatenate([[_START], tokens[:-1]])
    return mix(before * np.uint64(3) + mix(tokens + _TWIST))


def _cut(keys: np.ndarray, blocks: int) -> np.ndarray:
    """Where each block of the hash range starts in sorted keys."""
    return np.searchsorted(keys, np.arange(blocks, dtype=np.uint64) * np.uint64(2**64 // blocks)).tolist() + [len(keys)]


def _merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, int)
    return keys[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts


def _levels(counts: np.ndarray) -> np.ndarray:
    """0 for 0; then a level begins at 1, 2, 3, 4, 6, 8, 12, 16 and so on."""
    part, exponent = np.frexp(counts.astype(float))
    return np.where(counts > 1, 2 * (exponent - 1) + (part >= 0.75), counts)


def _means(levels: np.ndarray) -> np.ndarray:
    """The mean of the counts that have a level."""
    starts = np.array([0, 1, *(2.0 ** (i // 2) * (1 + i % 2 / 2) for i in range(2, MOST_LEVELS + 2))])
    return ((starts[:-1] + starts[1:] - 1) / 2)[levels]


def count(docs: DataFrame, blocks: int) -> DataFrame:
    """Exact counts of words and pairs: a row for each kind and block of the hash range.

    Columns: kind, block, keys and counts (packed), total, distinct, and ``levels``, the
    number of keys that reach each level.
    """

    def local(batches):
        hashes = WordHashes()
        held, size = [], 0

        def flush():
            tokens, pairs = (np.concatenate([h[k] for h in held]) for k in (0, 1))
            for kind, found in ((_WORDS, tokens), (_PAIRS, pairs)):
                keys, n = np.unique(found, return_counts=True)
                ends = _cut(keys, blocks)
                n = n.astype(np.uint32)
                parts = [(kind, b, keys[s:e].tobytes(), n[s:e].tobytes()) for b, (s, e) in enumerate(zip(ends, ends[1:], strict=False)) if e > s]
                for i in range(0, len(parts), 16):
                    yield pa.RecordBatch.from_pylist([dict(zip(("kind", "block", "keys", "counts"), p, strict=True)) for p in parts[i : i + 16]], schema=packed)

        for batch in batches:
            for text in texts(batch, "text"):
                tokens = _tokens(text, hashes)
                held.append((tokens, _pairs(tokens)))
                size += len(tokens)
                if size > HELD_TOKENS:
                    yield from flush()
                    held, size = [], 0
        if held:
            yield from flush()

    def merged(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(x, np.uint64) for x in table["keys"].to_pylist()])
        counts = np.concatenate([np.frombuffer(x, np.uint32) for x in table["counts"].to_pylist()]).astype(np.int64)
        keys, counts = _merge(keys, counts)
        reach = np.cumsum(np.bincount(_levels(counts), minlength=MOST_LEVELS + 1)[::-1])[::-1][1:]
        row = {"kind": table["kind"][0].as_py(), "block": table["block"][0].as_py(), "keys": keys.tobytes(), "counts": counts.tobytes()}
        return pa.Table.from_pylist([row | {"total": int(counts.sum()), "distinct": len(keys), "levels": reach.tolist()}], schema=full)

    packed = pa.schema([("kind", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
    full = pa.schema([*packed, ("total", pa.int64()), ("distinct", pa.int64()), ("levels", pa.list_(pa.int64()))])
    columns = "kind int, block int, keys binary, counts binary"
    parts = docs.select("text").mapInArrow(local, columns)
    return parts.groupBy("kind", "block").applyInArrow(merged, f"{columns}, total long, distinct long, levels array<long>")


def _bits(keys: np.ndarray, level, probe: int, size: int) -> np.ndarray:
    return mix(keys ^ mix(np.array([level * PROBES + probe + 1], np.uint64))) % np.uint64(size)


class Filter:
    """Bits of the log-frequency filter: for each kind, equal segments for the blocks."""

    def __init__(self, blocks: int, sizes: list[int], least: list[int], data: list[np.ndarray] | None = None):
        self.blocks, self.sizes, self.least = blocks, sizes, least
        self.data = data or [np.zeros(blocks * s // 8, np.uint8) for s in sizes]

    def level(self, kind: int, keys: np.ndarray) -> np.ndarray:
        """The level of each key, 0 if it is not held."""
        size, data = self.sizes[kind], self.data[kind]
        segment = np.minimum(keys // np.uint64(2**64 // self.blocks), np.uint64(self.blocks - 1)) * np.uint64(size)
        found, open_ = np.zeros(len(keys), np.int64), np.arange(len(keys))
        level = self.least[kind]
        while len(open_):
            for probe in range(PROBES):
                at = segment[open_] + _bits(keys[open_], level, probe, size)
                open_ = open_[(data[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1]
            found[open_] = level
            level += 1
        return found


def build_filter(counts: DataFrame, blocks: int, max_bytes: int = MAX_FILTER_BYTES) -> Filter:
    """The filter over all counted words and pairs; its segments are built where the counts lie."""
    reach = np.zeros((2, blocks, MOST_LEVELS), np.int64)
    for r in counts.select("kind", "block", "levels").collect():
        reach[r.kind, r.block] = r.levels
    least = [1, 1]

    def size(kind: int) -> int:
        """Bits of a segment: enough for the fullest one."""
        return -(-int(reach[kind, :, least[kind] - 1 :].sum(axis=1).max()) * BITS_PER_ENTRY // 64) * 64 or 64

    while least[_PAIRS] < MOST_LEVELS and (size(_WORDS) + size(_PAIRS)) * blocks > max_bytes * 8:
        least[_PAIRS] += 1
    sizes = [size(_WORDS), size(_PAIRS)]

    def segments(batches):
        for batch in batches:
            for row in batch.to_pylist():
                keys, levels = np.frombuffer(row["keys"], np.uint64), _levels(np.frombuffer(row["counts"], np.int64))
                n, first = sizes[row["kind"]], least[row["kind"]]
                on = np.zeros(n, bool)
                for level in range(first, int(levels.max(initial=0)) + 1):
                    keys = keys[levels >= level]
                    levels = levels[levels >= level]
                    for probe in range(PROBES):
                        on[_bits(keys, level, probe, n)] = True
                bits = np.packbits(on, bitorder="little").tobytes()
                yield pa.RecordBatch.from_pydict({"kind": pa.array([row["kind"]], pa.int32()), "block": pa.array([row["block"]], pa.int32()), "bits": [bits]})

    out = Filter(blocks, sizes, least)
    for r in counts.select("kind", "block", "keys", "counts").mapInArrow(segments, "kind int, block int, bits binary").toLocalIterator():
        width = sizes[r.kind] // 8
        out.data[r.kind][r.block * width : (r.block + 1) * width] = np.frombuffer(r.bits, np.uint8)
    return out


def _frequent(counts: DataFrame, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words of each block with their exact counts, FREQUENT_WORDS at most."""

    def top(batches):
        for batch in batches:
            for row in batch.to_pylist():
                keys, n = np.frombuffer(row["keys"], np.uint64), np.frombuffer(row["counts"], np.int64)
                best = np.argsort(-n, kind="stable")[: max(1, FREQUENT_WORDS // blocks)]
                yield pa.RecordBatch.from_pydict({"keys": [keys[best].tobytes()], "counts": [n[best].tobytes()]})

    rows = counts.filter(F.col("kind") == _WORDS).select("keys", "counts").mapInArrow(top, "keys binary, counts binary").collect()
    keys = np.frombuffer(b"".join(r["keys"] for r in rows), np.uint64)
    order = np.argsort(keys)
    return keys[order], np.frombuffer(b"".join(r["counts"] for r in rows), np.int64)[order]


def _interpolated(pair: np.ndarray, before: np.ndarray, single: np.ndarray) -> np.ndarray:
    """log10 probabilities of words, by the counts of the pair and of the word before."""
    share = np.minimum(1.0, np.divide(pair, before, out=np.zeros(len(pair)), where=before > 0))
    return np.log10(PAIR_WEIGHT * share + (1 - PAIR_WEIGHT) * single)


# A slice of documents: sums by document and how many words and pairs it asks for; for each of
# these its place among the slice's distinct keys and, for pairs, what else its score takes.
_SLICE = {
    **dict.fromkeys(("doc_id", "n_tokens", "known"), "long"),
    **dict.fromkeys(("base", "score"), "double"),
    **dict.fromkeys(("words", "pairs", "word_at", "pair_at"), "int"),
    **dict.fromkeys(("before", "single"), "double"),
}
_ARROW = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64()}


def look_up(asked: DataFrame, counts: DataFrame) -> DataFrame:
    """The counts of the keys that each slice asks for: slice, kind, block, counts (packed)."""

    def answer(table: pa.Table) -> pa.Table:
        slices_, keys, counts = (table[c].to_pylist() for c in ("slice", "keys", "counts"))
        have = next((i for i, x in enumerate(slices_) if x is None), None)
        known = np.frombuffer(keys[have] if have is not None else b"", np.uint64)
        times = np.frombuffer(counts[have] if have is not None else b"", np.int64)
        asking = [i for i, x in enumerate(slices_) if x is not None]
        found = []
        for i in asking:
            wanted = np.frombuffer(keys[i], np.uint64)
            at = np.minimum(np.searchsorted(known, wanted), max(len(known) - 1, 0))
            found.append((np.where(known[at] == wanted, times[at], 0) if len(known) else np.zeros(len(wanted), np.int64)).tobytes())
        return table.select(["slice", "kind", "block"]).take(pa.array(asking, pa.int64())).append_column("counts", pa.array(found, pa.binary()))

    stored = counts.select(F.lit(None).cast("long").alias("slice"), "kind", "block", "keys", "counts")
    every = asked.select("slice", "kind", "block", "keys", F.lit(None).cast("binary").alias("counts")).unionByName(stored)
    return every.groupBy("kind", "block").applyInArrow(answer, "slice long, kind int, block int, counts binary")


def score(docs: DataFrame, training: DataFrame, max_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    Both scores are log10 probabilities of the whole text, its end included. Null texts are
    empty and consist of the end. If nothing was counted, every token is unknown.
    """
    spark = docs.sparkSession
    blocks = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    counts = materialize(count(training, blocks), "counts")
    total = counts.filter(F.col("kind") == _WORDS).agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    n, space = total[0], total[0] + 0.5 * (total[1] + 1)
    held_filter = build_filter(counts, blocks, max_bytes)
    shared = spark.sparkContext.broadcast((vars(held_filter), *_frequent(counts, blocks)))
    # Pairs are only asked for if the filter leaves some out.
    stored = counts if held_filter.least[_PAIRS] > 1 else counts.filter(F.col("kind") == _WORDS)
    lists = [(name, pa.list_(_ARROW[kind])) for name, kind in _SLICE.items()]
    schema = pa.schema([("slice", pa.int64()), ("kind", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), *lists])

    def run(batches):
        held_filter, frequent, times = shared.value
        model = Filter(**held_filter)
        hashes, number = WordHashes(), TaskContext.get().partitionId() << 33
        for part in (p for batch in batches for p in slices(batch, "text", SLICE_BYTES)):
            each = [_tokens(t, hashes) for t in texts(part, "text")]
            sizes = np.array([len(t) for t in each])
            first = np.cumsum(sizes) - sizes
            tokens, pairs = np.concatenate(each), np.concatenate([_pairs(t) for t in each])

            at = np.minimum(np.searchsorted(frequent, tokens), max(len(frequent) - 1, 0))
            held = frequent[at] == tokens if len(frequent) else np.zeros(len(tokens), bool)
            c = np.zeros(len(tokens))
            c[held] = times[at[held]]
            base = np.where(held, np.log10((c + 0.5) / space), 0.0)

            c[~held] = _means(model.level(_WORDS, tokens[~held]))
            before = np.concatenate([[0], c[:-1]])
            before[first] = c[-1]  # as many starts as ends
            single = (c + 0.5) / space
            level = model.level(_PAIRS, pairs)
            left = (level == 0) & (before > 0) & (model.least[_PAIRS] > 1)
            logs = np.where(left, 0.0, _interpolated(_means(level), before, single))

            words, word_at = np.unique(tokens[~held], return_inverse=True)
            others, pair_at = np.unique(pairs[left], return_inverse=True)
            sums = [np.add.reduceat(x, first) for x in (held.astype(np.int64), base, logs, (~held).astype(np.int32), left.astype(np.int32))]
            row = [part.column("doc_id"), sizes, *sums, word_at, pair_at, before[left], single[left]]
            sliced = [pa.ListArray.from_arrays([0, len(x)], pa.array(x, _ARROW[t])) for x, t in zip(row, _SLICE.values(), strict=True)]
            blank = [pa.nulls(1, schema.field(name).type) for name in ("kind", "block", "keys")]
            yield pa.RecordBatch.from_arrays([pa.array([number]), *blank, *sliced], schema=schema)
            asked = []
            for kind, keys in ((_WORDS, words), (_PAIRS, others)):
                ends = _cut(keys, blocks)
                spans = [(b, s, e) for b, (s, e) in enumerate(zip(ends, ends[1:], strict=False)) if e > s]
                asked += [{"slice": number, "kind": kind, "block": b, "keys": keys[s:e].tobytes()} for b, s, e in spans]
            yield pa.RecordBatch.from_pylist(asked, schema=schema)
            number += 1

    columns = "slice long, kind int, block int, keys binary, " + ", ".join(f"{c} array<{t}>" for c, t in _SLICE.items())
    found = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, columns), "scored")

    def add_up(table: pa.Table) -> pa.Table:
        """The documents of one slice, with the counts that it asked for."""
        whole = table.filter(pc.is_null(table["kind"])).combine_chunks()
        ids = whole["doc_id"][0].values
        x = {name: whole[name][0].values.to_numpy(zero_copy_only=False) for name in _SLICE if name != "doc_id"}
        answers = table.filter(pc.is_valid(table["kind"])).sort_by("block").select(["kind", "counts"]).to_pylist()
        words, pairs = (np.frombuffer(b"".join(a["counts"] for a in answers if a["kind"] == k), np.int64) for k in (_WORDS, _PAIRS))
        word_doc, pair_doc = (np.repeat(np.arange(len(ids)), x[name]) for name in ("words", "pairs"))
        c, pair = words[x["word_at"]], _means(_levels(pairs[x["pair_at"]]))
        known = x["known"] + np.bincount(word_doc, c > 0, len(ids)).astype(np.int64)
        base = x["base"] + np.bincount(word_doc, np.log10((c + 0.5) / space), len(ids))
        logs = x["score"] + np.bincount(pair_doc, _interpolated(pair, x["before"], x["single"]), len(ids))
        return pa.table({"doc_id": ids, "n_tokens": x["n_tokens"], "n_known": known, "base_score": base, "score": logs})

    parts = found.filter("kind is null").drop("keys").unionByName(look_up(found.filter("kind is not null"), stored), allowMissingColumns=True)
    scored = parts.groupBy("slice").applyInArrow(add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score")
