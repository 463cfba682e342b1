"""Byte-pair encoding of whole texts by joining the encodings of their halves.

A long text is halved until a piece is short. The pieces are encoded independently, and
then joined pairwise up the tree. At each join the cut may have split a word, a
contraction or a character sequence that normalisation composes, so a window around the
cut is encoded again. The window grows until each side shares a token with the half it
overlaps: same id, same characters. Adjacent tokens decide whether a byte-pair encoding is
valid, so from a shared token outwards the half's own tokens hold. If a side never agrees,
the window reaches that side's end and replaces it whole. The result equals encoding the
text in one call, with work per join that does not depend on the text's length.

White space always ends a word. Where it is near the cut, the window is the one word that
was cut, and word encodings are remembered within a task.
"""

from __future__ import annotations

import os
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.words import slices

# Pieces of at most this many characters are encoded without a further cut.
LEAF_CHARS = 4096
# A word longer than this is encoded as a run of characters that itself may be cut.
LONG_WORD = 512
# First size of the window on each side of a cut inside a long word.
WINDOW = 64
# A shared token must be this many characters from the cut and from the window's end. No added
# token, contraction or composed character is longer, so none is cut where the sides agree.
MARGIN = 20
# How the vocabulary marks a token that ends a word.
WORD_END = "</w>"
# A task forgets its remembered words beyond this many and starts again.
CACHED_WORDS = 300_000
# Bytes of text that are encoded together.
SLICE_BYTES = 2 << 20


@dataclass
class Run:
    """One unbroken word: its characters, token ids and the (start, end) of each token."""

    text: str
    ids: list[int]
    spans: list[tuple[int, int]]


@dataclass
class Half:
    """Encoding of a piece of text.

    ``first`` and ``last`` are the words that touch its ends and so may continue beyond
    them; ``ids`` holds the tokens between, as 32-bit integers. A piece without white space is one word:
    ``last`` is None.
    """

    first: Run
    ids: bytes
    last: Run | None


class TreeEncoder:
    """Encodes texts with a ``tokenizers`` BPE model whose words never span white space."""

    def __init__(self, tokenizer, leaf_chars: int = LEAF_CHARS, long_word: int = LONG_WORD, window: int = WINDOW):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer, self.leaf, self.long_word, self.window = tokenizer, leaf_chars, long_word, window
        self.known: dict[str, bytes] = {"": b""}
        vocabulary = tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as packed 32-bit integers, without added special tokens."""
        pieces = [self._leaves(t) for t in texts]
        self._learn({w for p in pieces for x in p for w in x})
        return [self._ids(self._join_all([self._leaf(x) for x in p])) for p in pieces]

    def _leaves(self, text: str) -> list[list[str]]:
        """The text cut in halves until short, each piece as its words."""
        if len(text) <= self.leaf:
            return [text.replace("\n", " ").split(" ")]
        middle = len(text) // 2
        return self._leaves(text[:middle]) + self._leaves(text[middle:])

    def _learn(self, words: set[str]) -> None:
        """Encode all words not seen before.

        Plain words go into lines that are encoded in one parallel call, and their tokens are
        told apart by word ends: one for letters, one more for a closing mark. Should a line
        not have the ends expected, its words are encoded alone, as are all other words.
        """
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""}
        plain, other = [], []
        for w in words:
            if w not in self.known:
                (plain if w.isalpha() or (w[-1] in ".,;:!?" and w[:-1].isalpha()) else other).append(w)
        lines = [plain[i : i + 200] for i in range(0, len(plain), 200)]
        for line, e in zip(lines, self.tokenizer.encode_batch_fast([" ".join(x) for x in lines], add_special_tokens=False), strict=True):
            ids = np.array(e.ids, np.int32)
            ends = np.flatnonzero(self.closes[ids]) + 1
            nth = np.cumsum([1 + (not w.isalpha()) for w in line])
            if len(ends) != nth[-1]:
                other += line
                continue
            packed, start = ids.tobytes(), 0
            for w, end in zip(line, (ends[nth - 1] * 4).tolist(), strict=True):
                self.known[w] = packed[start:end]
                start = end
        for w, e in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False), strict=True):
            self.known[w] = _packed(e.ids)

    def _word(self, word: str) -> bytes:
        ids = self.known.get(word)
        return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids) if ids is None else ids

    def _run(self, text: str) -> Run:
        """A word at an end; the tokens of short ones are found again when it is joined."""
        if len(text) <= self.long_word:
            return Run(text, [], [])
        e = self.tokenizer.encode(text, add_special_tokens=False)
        return Run(text, e.ids, e.offsets)

    def _leaf(self, words: list[str]) -> Half:
        if len(words) == 1:
            return Half(self._run(words[0]), b"", None)
        ids = b"".join(map(self.known.__getitem__, words[1:-1]))
        return Half(self._run(words[0]), ids, self._run(words[-1]))

    def _join_all(self, halves: list[Half]) -> Half:
        while len(halves) > 1:
            pairs = [self._join(a, b) for a, b in zip(halves[::2], halves[1::2], strict=False)]
            halves = pairs + halves[len(pairs) * 2 :]
        return halves[0]

    def _join(self, a: Half, b: Half) -> Half:
        middle = self._join_runs(a.last or a.first, b.first)
        if a.last is None and b.last is None:
            return Half(middle, b"", None)
        if a.last is None:
            return Half(middle, b.ids, b.last)
        if b.last is None:
            return Half(a.first, a.ids, middle)
        return Half(a.first, b"".join((a.ids, self._run_ids(middle), b.ids)), b.last)

    def _run_ids(self, run: Run) -> bytes:
        return _packed(run.ids) if len(run.text) > self.long_word else self._word(run.text)

    def _ids(self, h: Half) -> bytes:
        return self._run_ids(h.first) + h.ids + (self._run_ids(h.last) if h.last else b"")

    def _join_runs(self, a: Run, b: Run) -> Run:
        """The encoding of two parts of one word, from those of the parts."""
        text, cut = a.text + b.text, len(a.text)
        if len(a.text) <= self.long_word or len(b.text) <= self.long_word:
            a, b = self._spanned(a), self._spanned(b)
        if len(text) <= self.long_word:
            return Run(text, [], [])
        left_size = right_size = self.window
        while True:
            lo, hi = max(0, cut - left_size), min(len(text), cut + right_size)
            e = self.tokenizer.encode(text[lo:hi], add_special_tokens=False)
            spans = [(s + lo, t + lo) for s, t in e.offsets]
            left = (0, 0) if lo == 0 else _shared(a.ids, a.spans, 0, e.ids, spans, lo, cut)
            right = (len(b.ids), len(e.ids)) if hi == len(text) else _shared(b.ids, b.spans, cut, e.ids, spans, cut, hi)
            if left and right and left[1] <= right[1]:
                (i, k), (j, m) = left, right
                moved = [(s + cut, t + cut) for s, t in b.spans[j:]]
                return Run(text, a.ids[:i] + e.ids[k:m] + b.ids[j:], a.spans[:i] + spans[k:m] + moved)
            left_size *= 1 if left else 2
            right_size *= 1 if right else 2
            if left and right:
                left_size, right_size = left_size * 2, right_size * 2

    def _spanned(self, run: Run) -> Run:
        if run.ids or not run.text:
            return run
        e = self.tokenizer.encode(run.text, add_special_tokens=False)
        return Run(run.text, e.ids, e.offsets)


def _shared(ids, spans, shift, window_ids, window_spans, lo, hi):
    """Positions (in the half, in the window) of a token that both have, nearest the middle of lo..hi.

    Tokens near the window's ends and near the cut may be artefacts of cutting, and
    characters split into several tokens share one span, so only tokens count whose
    characters are theirs alone and lie MARGIN within lo..hi.
    """
    at = {}
    lo, hi = lo + MARGIN, hi - MARGIN
    start = _first_from(spans, lo - shift)
    for i in range(start, len(ids)):
        s, t = spans[i][0] + shift, spans[i][1] + shift
        if s >= hi:
            break
        if lo < s and t < hi and (i == 0 or spans[i - 1][1] <= spans[i][0]) and (i + 1 == len(ids) or spans[i + 1][0] >= spans[i][1]):
            at[s, t, ids[i]] = i
    both = [(at[key], k) for k, (span, token) in enumerate(zip(window_spans, window_ids, strict=True)) if (key := (*span, token)) in at]
    return both[len(both) // 2] if both else None


def _first_from(spans, position) -> int:
    """Index of the first span that starts at ``position`` or later (starts never fall)."""
    lo, hi = 0, len(spans)
    while lo < hi:
        mid = (lo + hi) // 2
        lo, hi = (mid + 1, hi) if spans[mid][0] < position else (lo, mid)
    return lo


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _lists(packed: list[bytes]) -> pa.Array:
    """An Arrow array of integer lists from packed integers."""
    ends = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def _read(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


def _load(model: str):
    from tokenizers import Tokenizer

    # Tasks fill the cores already, and each thread of the tokenizer keeps memory of its own.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(model)


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of ``text`` as an array<int> column named ``ids``.

    ``tokenizer_file`` is read once where the job is defined and travels with it, so the
    executors need no such file. Null text has no tokens. An existing column named ``ids``
    is replaced.
    """
    kept = docs.drop(ids)
    schema = T.StructType([*kept.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType(), False), False)])
    return kept.mapInArrow(_encoding(_read(tokenizer_file), text, ids), schema)


def _encoding(model: str, text: str, ids: str):
    def run(batches):
        encoder = TreeEncoder(_load(model))
        for batch in batches:
            for part in slices(batch, text, SLICE_BYTES):
                found = encoder.encode_batch([x or "" for x in part.column(text).to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns, _lists(found)], names=[*part.schema.names, ids])

    return run


def decode(docs: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that the array of token ids stands for, special tokens included.

    Null and empty arrays decode to empty text. An existing column named ``text`` is replaced.
    """
    kept = docs.drop(text)
    schema = T.StructType([*kept.schema.fields, T.StructField(text, T.StringType(), False)])
    return kept.mapInArrow(_decoding(_read(tokenizer_file), ids, text), schema)


def _decoding(model: str, ids: str, text: str):
    def run(batches):
        tokenizer = _load(model)
        # Without a decoder of its own, a tokenizer's text is its tokens joined by spaces.
        plain = tokenizer.decoder is None
        tokens = tokenizer.get_vocab(with_added_tokens=True)
        names = pa.array([t for t, _ in sorted(tokens.items(), key=lambda x: x[1])])
        plain = plain and sorted(tokens.values()) == list(range(len(names)))
        del tokens
        if plain:
            tokenizer = None  # its tables are not needed further and take memory beside the encoder's
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                lists = pc.fill_null(part.column(ids), pa.scalar([], part.column(ids).type))
                if plain:
                    ends = pa.array(np.cumsum([0, *pc.list_value_length(lists).to_pylist()]), pa.int32())
                    found = pc.binary_join(pa.ListArray.from_arrays(ends, names.take(lists.flatten())), " ")
                else:
                    found = pa.array(tokenizer.decode_batch(lists.to_pylist(), skip_special_tokens=False), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, found], names=[*part.schema.names, text])

    return run


def digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of its ids and of the decoded text."""
    model = _read(tokenizer_file)
    encoding, decoding = _encoding(model, "text", "ids"), _decoding(model, "ids", "decoded")
    # Both steps share one Python process for each task, and pass small batches on.
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    both = rows.mapInArrow(lambda batches: decoding(x.select(["doc_id", "ids"]) for x in encoding(batches)), "doc_id long, ids array<int>, decoded string")
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
