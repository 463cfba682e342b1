"""Quality of documents from rules that vote, combined by a label model.

Each rule looks for one fault and votes against a text that has it. Otherwise it abstains: that
a text lacks one fault says little about the others. The label model learns from the votes of
the whole corpus how far each rule can be trusted, and a document is judged by the probability
that it is good. Rules are trusted beforehand, so one failed rule mostly rejects a document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import label_model
from marquee.llm.words import WordHashes, grams, slices, texts
from marquee.operators.graph import materialize

SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\r\f\x0b"
_UPPER = bytes(range(0x41, 0x5B))

# Share of good documents assumed before any vote is seen.
PRIOR = 0.8

# Rule: votes bad from this value on, else it abstains.
RULES = {
    "symbols_per_word": 0.1,
    "repeat_share": 0.3,
    "dup_line_share": 0.5,
    "upper_share": 0.4,
    "exclaimed_share": 0.2,
    "top_word_share": 0.3,
}
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _measure(text: bytes, words_of: WordHashes) -> tuple[int, int, int, int, list[float]]:
    """Words, symbols, repeated lines, words in repeated runs of three, and the rules' properties."""
    words = text.split()
    n = len(words)
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [x for x in text.split(b"\n") if x.strip(_SPACE)]
    dup_lines = len(lines) - len(set(lines))
    if not n:
        return 0, symbols, dup_lines, 0, []
    hashes = words_of.array(words)
    repeat = 0
    if n > 3:
        _, where, times = np.unique(grams(hashes, 3), return_inverse=True, return_counts=True)
        again = times[where] > 1
        covered = np.zeros(n, bool)
        for k in range(3):
            covered[k : k + len(again)] |= again
        repeat = int(covered.sum())
    letters = max(1, len(text) - len(text.translate(None, _UPPER + _UPPER.lower())))
    upper = len(text) - len(text.translate(None, _UPPER))
    top = int(np.unique(hashes, return_counts=True)[1].max()) if n >= 20 else 0
    rules = [symbols / n, repeat / n, dup_lines / len(lines), upper / letters, text.count(b"!") / n, top / n]
    return n, symbols, dup_lines, repeat, rules


def votes(docs: DataFrame) -> DataFrame:
    """Per document the counts, and ``votes``: 0 for bad or -1 to abstain, by rule."""
    limits = np.array(list(RULES.values()))

    def run(batches):
        words_of = WordHashes()
        for batch in batches:
            for part in slices(batch, "text"):
                bodies = texts(part, "text")
                found = [_measure(t, words_of) for t in bodies]
                # Characters less those between words.
                chars = [len(t.decode()) - (len(t) - len(t.translate(None, _SPACE))) for t in bodies]
                cast = []
                for *_, rules in found:
                    cast.append(np.where(np.array(rules or [0] * len(limits)) >= limits, 0, -1).astype(np.int8))
                columns = [[f[0] for f in found], chars, *([f[k] for f in found] for k in (1, 2, 3))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns), pa.array(cast, pa.list_(pa.int8()))],
                    names=["doc_id", *_COUNTS, "votes"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(run, f"doc_id long, {', '.join(f'{c} long' for c in _COUNTS)}, votes array<tinyint>")


def judge(docs: DataFrame, prior: float = PRIOR) -> DataFrame:
    """Per document its counts and ``quality``, the probability that it is good.

    The votes of all documents are counted by pattern, of which there are at most 2 to the
    number of rules. Null and empty texts get no vote.
    """
    voted = materialize(votes(docs), "votes")
    rows = voted.groupBy("votes").agg(F.count("*").alias("n")).collect()
    patterns = np.array([r.votes for r in rows], int).reshape(-1, len(RULES))
    model = label_model.fit(patterns, np.array([r.n for r in rows], float), prior)
    known = [(r.votes, float(q)) for r, q in zip(rows, model.posterior(patterns), strict=True)]
    quality = docs.sparkSession.createDataFrame(known, "votes array<tinyint>, quality double")
    return voted.join(F.broadcast(quality), "votes").select("doc_id", *_COUNTS, "quality")


def verdicts(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """The counts with ``base_failed`` (too short, or mostly repeated) and ``kept``.

    A document is kept if it did not fail and is more likely good than bad.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judge(docs).select("doc_id", *_COUNTS, failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")
