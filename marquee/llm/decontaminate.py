"""Find passages of benchmark items in training documents with a positional inverted index.

The index is spread over the cluster by document: each task stores, for the terms that
benchmark items use, the positions at which its documents' tokens have them. A phrase is
looked up from its rarest term in that part of the index: the term's positions, less the
term's offset in the phrase, are the possible starts, and every further term keeps the
starts at which it stands at its own offset. If it may stand up to ``slop`` words aside, the
match is a proximity match. No posting leaves its task, so neither a common passage nor a
common word crowds another task.

Items travel to the tasks in blocks of bounded size; every block meets every document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import slices, texts

PHRASE_WORDS = 10
SLOP = 2
# Words of benchmark items that one block holds (some 50 MB in a task).
BLOCK_WORDS = 500_000

# A-Z become a-z; all other ASCII characters but digits and letters separate words.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def tokens(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all characters beyond ASCII."""
    return text.translate(_FOLD).split()


def _blocks(items: DataFrame, words: int):
    """Lists of (item_id, tokens) that hold about ``words`` words each, or one item."""
    block, held = [], 0
    for row in items.select("item_id", "text").distinct().toLocalIterator():
        found = tokens((row.text or "").encode())
        if found and row.item_id is not None:
            if block and held + len(found) > words:
                yield block
                block, held = [], 0
            block.append((row.item_id, found))
            held += len(found)
    yield block


class Index:
    """Positions of known terms in a sequence of documents."""

    def __init__(self, documents: list[list[bytes]], terms: dict[bytes, int], gap: int):
        sizes = np.array([len(d) for d in documents], np.int64)
        self.starts = np.concatenate([[gap], gap + np.cumsum(sizes + gap)])
        self.term = np.full(self.starts[-1] + gap, -1, np.int32)
        for start, words in zip(self.starts, documents, strict=False):
            self.term[start : start + len(words)] = [terms.get(w, -1) for w in words]
        known = np.flatnonzero(self.term >= 0)
        self.postings = known[np.argsort(self.term[known], kind="stable")]
        self.bounds = np.searchsorted(self.term[self.postings], np.arange(len(terms) + 1))

    def find(self, phrase: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of exact matches, and of matches with words up to ``slop`` places aside."""
        sizes = self.bounds[phrase + 1] - self.bounds[phrase]
        order = np.argsort(sizes, kind="stable")
        rarest = phrase[order[0]]
        exact = near = self.postings[self.bounds[rarest] : self.bounds[rarest + 1]] - order[0]
        if sizes[order[0]]:
            for k in order[1:]:
                exact = exact[self.term[exact + k] == phrase[k]]
                there = np.zeros(len(near), bool)
                for aside in range(-slop, slop + 1):
                    there |= self.term[near + k + aside] == phrase[k]
                near = near[there]
                if not len(near):
                    break
        return exact, near


def _search(docs: DataFrame, block, n: int, slop: int) -> DataFrame:
    terms = {w: i for i, w in enumerate(sorted({w for _, words in block for w in words}))}
    phrases: dict[tuple[int, ...], set] = {}
    for item, words in block:
        ids = [terms[w] for w in words]
        for i in range(max(1, len(ids) - n + 1)):
            phrases.setdefault(tuple(ids[i : i + n]), set()).add(item)
    shared = docs.sparkSession.sparkContext.broadcast((terms, [(np.array(p), sorted(items)) for p, items in phrases.items()]))

    def run(batches):
        terms, phrases = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                documents = [tokens(t) for t in texts(part, "text")]
                index = Index(documents, terms, gap=n + slop)
                hit = np.zeros(len(index.term) + 1, np.int32)
                found, close = [set() for _ in documents], [set() for _ in documents]
                for phrase, items in phrases:
                    exact, near = index.find(phrase, slop)
                    np.add.at(hit, exact, 1)
                    np.add.at(hit, exact + len(phrase), -1)
                    for starts, to in ((exact, found), (near, close)):
                        for d in np.unique(np.searchsorted(index.starts, starts, side="right") - 1):
                            to[d].update(items)
                covered = np.cumsum(hit) > 0
                hits = [np.flatnonzero(covered[s : s + len(w)]).astype(np.int32) for s, w in zip(index.starts, documents, strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([len(w) for w in documents], pa.int64()),
                        pa.array(hits, pa.list_(pa.int32())),
                        pa.array([list(x) for x in found], pa.list_(pa.int64())),
                        pa.array([list(x) for x in close], pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_words", "hits", "items", "near_items"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(
        run, "doc_id long, n_words long, hits array<int>, items array<long>, near_items array<long>"
    )


def find_items(docs: DataFrame, items: DataFrame, n: int = PHRASE_WORDS, slop: int = SLOP, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per document: n_words, hits (positions of words in exact matches), items, near_items.

    ``items`` has an integer item_id and text. Each run of ``n`` words of an item is searched;
    an item with fewer words is searched whole, one without words never matches.
    ``near_items`` are those with exact or proximity matches. Null texts have no words. With
    several blocks, rows that repeat a doc_id are merged into one.
    """
    found = [_search(docs, block, n, slop) for block in _blocks(items, block_words)]
    if len(found) == 1:
        return found[0]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    merged = [F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("hits", "items", "near_items")]
    return every.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), *merged)
