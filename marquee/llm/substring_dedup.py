"""Remove passages that occurred before, wherever they start and end.

A window is a number of consecutive words of one document, and every word of a window that
also starts earlier in the corpus goes. Suffix automata of reference passages tell which
windows do: documents' passages are streamed past them, and the matching statistics (how
many of the last words occur in the reference) show every match of full length.

An automaton of the whole corpus would fit nowhere, so the reference is cut into shards,
and each passage meets only the shard that can know it:

* Of all short word runs in a window, the one with the smallest hash is its key. Windows
  that share the key form a *piece*, and equal windows have equal keys. Pieces whose key
  occurs once in the corpus are unique and go no further.
* Pieces with equal text count once: all but the first are repeats as a whole. A passage with
  any number of copies therefore costs one entry of a shard.
* Different pieces with one key go to one shard, whose automaton finds the windows that they
  have in common. A key with very many different pieces, as around a common phrase, is not
  put into one shard: its windows are told apart by their own hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import grams, mix, slices, word_hashes
from marquee.operators.graph import materialize

WINDOW_WORDS = 20
KEY_WORDS = 6
# A shard's automaton holds about this many pieces (some 50 MB in a task).
SHARD_PIECES = 5000
# Keys with more different pieces than this are split by window.
CROWD = 1000
SLICE_BYTES = 2 << 20

OWN = ["doc_id", "copy"]
PLACE = [*OWN, "start"]


class Automaton:
    """Suffix automaton of word sequences; each state knows the first sequence that it occurs in."""

    def __init__(self):
        self.next, self.link, self.length, self.first = [{}], [-1], [0], [-1]

    def _state(self, moves: dict, link: int, length: int, first: int) -> int:
        for values, value in ((self.next, moves), (self.link, link), (self.length, length), (self.first, first)):
            values.append(value)
        return len(self.next) - 1

    def _target(self, state: int, word: int) -> int:
        """Where ``word`` leads, as a state whose longest sequence is one word longer."""
        known = self.next[state][word]
        if self.length[known] == self.length[state] + 1:
            return known
        split = self._state(dict(self.next[known]), self.link[known], self.length[state] + 1, self.first[known])
        self.link[known] = split
        while state >= 0 and self.next[state].get(word) == known:
            self.next[state][word] = split
            state = self.link[state]
        return split

    def add(self, words: list[int], number: int) -> None:
        """Add sequence ``number``; numbers must rise."""
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._target(last, word)
                continue
            new, state = self._state({}, 0, self.length[last] + 1, number), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._target(state, word)
            last = new

    def matches(self, words: list[int], most: int):
        """Matching statistics: for each word, the length (``most`` at most) of the longest run
        that ends there and occurs in the automaton, and the first sequence that has it."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            if length > most:
                length = most
            while state and self.length[self.link[state]] >= length:
                state = self.link[state]
            yield length, self.first[state]


def _lowest(values: np.ndarray, n: int) -> np.ndarray:
    """The least of every ``n`` consecutive values."""
    size = 1
    while 2 * size <= n:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - n + size], values[n - size :])


def _window_hash(keys: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the windows at ``starts``, from the hashes of the short runs they consist of."""
    out = np.zeros(len(starts), np.uint64)
    for i in [*range(0, n - KEY_WORDS, KEY_WORDS), n - KEY_WORDS]:
        out = mix(out + keys[starts + i])
    return out


def _cut(hashes: np.ndarray, bounds: np.ndarray, n: int):
    """(document number, first window, number of windows, key, content) of all pieces."""
    document = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    if len(hashes) < n:
        return [np.empty(0, np.int64)] * 5
    keys = grams(hashes, KEY_WORDS)
    # The upper half of a hash decides; of equal ones the first.
    ranked = (keys >> np.uint64(32) << np.uint64(32)) | np.arange(len(keys), dtype=np.uint64)
    key_at = (_lowest(ranked, n - KEY_WORDS + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    windows = np.flatnonzero(document[: len(key_at)] == document[n - 1 :])
    key_at = key_at[windows]
    new = np.flatnonzero(np.diff(key_at, prepend=-1))
    first, last = windows[new], windows[np.append(new[1:], len(windows)) - 1] if len(new) else windows
    content = mix(_window_hash(keys, first, n) + mix(_window_hash(keys, last, n)))
    return document[first], first - bounds[document[first]], last - first + 1, keys[key_at[new]], content


def _pieces(docs: DataFrame, n: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                document, start, windows, key, content = _cut(*word_hashes(part.column("text")), n)
                own = [part.column(c).take(pa.array(document)) for c in OWN]
                numbers = [pa.array(x, pa.int32()) for x in (start, windows)] + [pa.array(x.view(np.int64)) for x in (key, content)]
                yield pa.RecordBatch.from_arrays([*own, *numbers], names=[*PLACE, "n", "key", "content"])

    return docs.mapInArrow(run, "doc_id long, copy long, start int, n int, key long, content long")


def _later(rows: DataFrame, *key: str) -> DataFrame:
    """The rows that are not the first ones with their key.

    The first ones are stored before the join, as Spark can split a crowded key only between
    two tables that it shuffles.
    """
    first = rows.groupBy(*key).agg(F.min(F.struct(*PLACE)).alias("first"), F.count("*").alias("times"))
    first = materialize(first.filter("times > 1").drop("times"), "first")
    return rows.join(first, [*key]).filter(F.struct(*PLACE) > F.col("first")).select(*PLACE, "n")


def _texts(docs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """Word hashes of the wanted pieces; crowded ones are cut into windows with keys of their own."""
    lists = wanted.groupBy(*OWN).agg(F.collect_list(F.struct("start", "n", "key", "crowded")).alias("pieces"))

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                hashes, bounds = word_hashes(part.column("text"))
                whole = grams(hashes, KEY_WORDS)
                rows = []
                for i, pieces in enumerate(part.column("pieces").to_pylist()):
                    own = [part.column(c)[i].as_py() for c in OWN]
                    for p in pieces:
                        at = bounds[i] + p["start"]
                        if p["crowded"]:
                            keys = _window_hash(whole, np.arange(at, at + p["n"]), n).view(np.int64).tolist()
                            rows += [(*own, p["start"] + k, 1, key, None) for k, key in enumerate(keys)]
                        else:
                            rows.append((*own, p["start"], p["n"], p["key"], hashes[at : at + p["n"] + n - 1].view(np.int64)))
                columns = list(zip(*rows, strict=True)) or [[]] * 6
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=[*PLACE, "n", "key", "words"]
                )

    joined = docs.join(lists, OWN).select(*OWN, "text", "pieces")
    return joined.mapInArrow(run, "doc_id long, copy long, start int, n int, key long, words array<long>")


def _search(n: int):
    """Windows of a shard's pieces that an earlier piece has too."""

    def run(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(c, "ascending") for c in PLACE])
        places = list(zip(*(shard.column(c).to_pylist() for c in PLACE), strict=True))
        pieces = dict(zip(places, shard.column("words").to_pylist(), strict=True))
        reference = Automaton()
        for number, words in enumerate(pieces.values()):
            reference.add(words, number)
        found = []
        for number, ((*own, start), words) in enumerate(pieces.items()):
            for end, (length, first) in enumerate(reference.matches(words, n)):
                if length == n and first < number:
                    found.append((*own, start + end - n + 1, 1))
        columns = list(zip(*found, strict=True)) or [[]] * 4
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=[*PLACE, "n"])

    return run


def _without(docs: DataFrame, spans: DataFrame, n: int) -> DataFrame:
    lists = spans.groupBy(*OWN).agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("counts"))

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                sizes, removed, kept = [], [], []
                columns = (part.column("text").cast(pa.binary()), part.column("starts"), part.column("counts"))
                for text, starts, counts in zip(*(c.to_pylist() for c in columns), strict=True):
                    words = (text or b"").split()
                    sizes.append(len(words))
                    if starts:
                        change = np.zeros(len(words) + 1, np.int64)
                        np.add.at(change, starts, 1)
                        np.add.at(change, np.add(starts, counts) + n - 1, -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                    removed.append(sizes[-1] - len(words))
                    kept.append(b" ".join(words))
                numbers = [pa.array(x, pa.int64()) for x in (sizes, removed)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *numbers, pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "text"]
                )

    joined = docs.join(lists, OWN, "left").select("doc_id", "text", "starts", "counts")
    return joined.mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")


def deduplicate(docs: DataFrame, n: int = WINDOW_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, text): every document without the words of repeated windows.

    A word goes if it lies in a window of ``n`` words that also starts earlier, in a document
    with a smaller id or further up in the same one. Words are separated by ASCII white space
    and compared exactly; the kept ones are joined by single spaces. Null texts have no words.
    Rows that share an id are ordered by a hash of their text; if they share the text too, they
    are one document and treated alike. Rows without an id stay as they are.
    """
    if n < 2 * KEY_WORDS:
        raise ValueError(f"a window has {2 * KEY_WORDS} words at least")
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("copy"), F.col(text).alias("text"))
    pieces = _pieces(docs.filter("doc_id is not null"), n)
    varied = (F.min("content") != F.max("content")).alias("varied")
    keys = materialize(pieces.groupBy("key").agg(F.count("*").alias("times"), varied).filter("times > 1").drop("times"), "keys")
    pieces = materialize(pieces.join(keys, "key"), "pieces")

    firsts = pieces.filter("varied").groupBy("key", "content").agg(F.min(F.struct(*PLACE, "n")).alias("first")).select("key", "first.*")
    crowded = (F.count("*") > CROWD).alias("crowded")
    firsts = materialize(firsts, "firsts")
    wanted = firsts.join(firsts.groupBy("key").agg(crowded), "key")
    texts = materialize(_texts(docs, wanted, n), "texts")
    shards = texts.filter("words is not null").withColumn("shard", F.pmod("key", F.lit(firsts.count() // SHARD_PIECES + 1)))
    common = shards.groupBy("shard").applyInArrow(_search(n), "doc_id long, copy long, start int, n int")

    spans = _later(pieces, "key", "content").unionByName(common).unionByName(_later(texts.filter("words is null"), "key"))
    return _without(docs, spans, n)
