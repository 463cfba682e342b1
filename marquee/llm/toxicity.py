"""Toxicity scores learned with weak supervision.

Labelled documents show which words and which word beginnings are telling. Terms that surely
mark toxic documents become voters, until they cover the toxic documents of every language: a word is a lexicon entry, a beginning is a pattern that also covers
endings not seen before. A generative label model estimates how far each voter can be
trusted and which of them repeat each other, and turns their votes into the probability
that a document is toxic. A linear classifier learns from these probabilities over a larger
vocabulary, and scores any text in one pass.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm import label_model
from marquee.llm.words import slices
from marquee.operators.graph import materialize

# Voters, vocabulary and classifier are fitted to about this many labelled documents, chosen
# by a hash of their id.
TRAINING_ROWS = 20_000
VOCABULARY = 2048
# Voters are added until each toxic training document has this many, if there are such terms.
VOTERS_EACH = 3
# A voter's documents are toxic more often than not, at this many standard errors.
SURENESS = 3.0
# A term needs this many training documents to be considered.
LEAST_DOCUMENTS = 4
# Lengths of the word beginnings that are looked at.
BEGINNINGS = (4, 5, 6)
PRIOR = 0.1

_WORD = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> set[str]:
    """The text's distinct lower-case words, and beginnings of longer words marked by a hyphen."""
    words = set(_WORD.findall((text or "").lower()))
    return words.union(*({w[:n] + "-" for w in words if len(w) > n} for n in BEGINNINGS))


def _count_terms(rows: DataFrame) -> DataFrame:
    """(term, toxic, clean): documents of either label that have the term."""

    def run(batches):
        counts = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                counts[toxic].update(terms(text))
            if sum(map(len, counts)) > 500_000:
                yield _counted(*counts)
                counts = Counter(), Counter()
        yield _counted(*counts)

    partial = rows.select("text", "toxic").mapInArrow(run, "term string, toxic long, clean long")
    return partial.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _counted(clean: Counter, toxic: Counter) -> pa.RecordBatch:
    every = list(clean.keys() | toxic.keys())
    return pa.RecordBatch.from_arrays(
        [pa.array(every, pa.string()), pa.array([toxic[t] for t in every], pa.int64()), pa.array([clean[t] for t in every], pa.int64())],
        names=["term", "toxic", "clean"],
    )


def _present(rows: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``terms``: those of the vocabulary that each text has, and its ``toxic`` label."""

    def run(batches):
        known = set(vocabulary)
        for batch in batches:
            found = [list(terms(t) & known) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string()))], names=["terms"]).append_column("toxic", batch.column("toxic"))

    return rows.select("text", "toxic").mapInArrow(run, "terms array<string>, toxic int")


def _surely(toxic: Column, clean: Column) -> Column:
    """Lower bound (Wilson's) of the share of toxic documents among those with a term."""
    n, z = toxic + clean, SURENESS
    share = toxic / n
    return (share + z * z / (2 * n) - z * F.sqrt(share * (1 - share) / n + z * z / (4 * n * n))) / (1 + z * z / n)


def _choose_voters(precision: dict[str, float], spoken: list[list[str]]) -> dict[str, float]:
    """Of the candidate terms, most telling first, those that give each document enough voters.

    ``spoken`` lists the candidates in each toxic document. Each step takes the term that speaks
    on most documents still lacking voters. Words that a voting beginning covers have no own vote.
    """
    place = {t: i for i, t in enumerate(precision)}
    lacking = dict.fromkeys(range(len(spoken)), VOTERS_EACH)
    where = defaultdict(list)
    for i, found in enumerate(spoken):
        for t in found:
            where[t].append(i)
    helps = Counter({t: len(rows) for t, rows in where.items()})
    voters: dict[str, float] = {}
    while helps:
        best = max(helps, key=lambda t: (helps[t], -place[t]))
        if not helps[best]:
            break
        voters[best] = precision[best]
        for i in where[best]:
            lacking[i] -= 1
            if lacking[i] == 0:
                helps.subtract(t for t in spoken[i] if t in helps)
        for t in [t for t in helps if t == best or (best[-1] == "-" and t.startswith(best[:-1]))]:
            del helps[t]
    return voters


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> dict[str, float]:
    """Weight of each term in the log odds of toxicity; the empty term holds the constant.

    ``labels`` has doc_id and toxic (0 or 1; rows with null are ignored). Without labels of
    both kinds there is nothing to learn, and every text gets the prior.
    """
    labels = labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    n = labels.count()
    million = 1_000_000
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(million)) < math.ceil(million * training_rows / max(n, 1)))
    rows = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")
    size = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return {"": math.log(PRIOR / (1 - PRIOR))}

    rate1, rate0 = (F.col("toxic") + 0.5) / (size[1] + 1.0), (F.col("clean") + 0.5) / (size[0] + 1.0)
    # How surely the term's documents are more often toxic than others are.
    gain = F.col("toxic") * F.log(rate1 / rate0)
    telling = _count_terms(rows).filter(F.col("toxic") + F.col("clean") >= LEAST_DOCUMENTS)
    best = telling.select("term", "toxic", "clean", (rate1 / rate0).alias("times"), gain.alias("gain"))
    vocabulary = [r.term for r in best.orderBy(F.desc(F.abs("gain")), "term").limit(VOCABULARY).collect()]
    sure = best.filter(_surely(F.col("toxic"), F.col("clean")) >= 0.5).filter("times >= 20").orderBy(F.desc("gain"), "term").collect()
    precision = {r.term: (r.toxic + 0.5) / (r.toxic + r.clean + 1) for r in sure}
    spoken = _present(rows.filter("toxic = 1"), list(precision)).collect()
    voters = _choose_voters(precision, [r.terms for r in spoken])
    if not voters:
        return {"": math.log(PRIOR / (1 - PRIOR))}
    vocabulary = sorted({*vocabulary, *voters})

    found = materialize(_present(rows, vocabulary), "terms")
    said = F.array_sort(F.array_intersect("terms", F.array(*map(F.lit, voters))))
    # At most as many patterns as there are training rows.
    patterns = found.groupBy(said.alias("said"), "toxic").agg(F.count("*").alias("n")).collect()
    # The label votes as well, so documents without any voter are not taken for clean ones.
    votes = np.array([[*(1 if v in r.said else -1 for v in voters), r.toxic] for r in patterns])
    model = label_model.fit(votes, np.array([r.n for r in patterns], float), PRIOR, np.array([*voters.values(), label_model.TRUST]))
    known = [(r.said, r.toxic, float(p)) for r, p in zip(patterns, model.posterior(votes), strict=True)]
    posterior = found.sparkSession.createDataFrame(known, "said array<string>, toxic int, p double")

    # A row counts as toxic by its probability, and as clean by the rest.
    soft = found.withColumn("said", said).join(F.broadcast(posterior), ["said", "toxic"])
    both = soft.select("terms", F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("p").alias("w")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("p")).alias("w")))).alias("x"))
    vectors = CountVectorizerModel.from_vocabulary(vocabulary, "terms", "features").setBinary(True).transform(both.select("terms", "x.label", "x.w"))
    fitted = LogisticRegression(weightCol="w", regParam=0.0001, maxIter=30, standardization=False).fit(vectors)
    return {"": float(fitted.intercept)} | {t: float(w) for t, w in zip(vocabulary, fitted.coefficients.toArray(), strict=True) if w}


def score(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """(doc_id, score): the probability that each text is toxic; null counts as empty text."""

    def run(batches):
        weight_of, constant = dict(weights), weights[""]
        shares: dict[str, tuple[str, ...]] = {}
        for batch in (part for whole in batches for part in slices(whole, "text")):
            out = []
            for text in batch.column("text").to_pylist():
                have: set[str] = set()
                for w in set(_WORD.findall((text or "").lower())):
                    known = shares.get(w)
                    if known is None:
                        known = shares[w] = tuple(t for t in terms(w) if t in weight_of)
                    if known:
                        have.update(known)
                total = constant + sum(map(weight_of.__getitem__, sorted(have)))
                out.append(1 / (1 + math.exp(-max(-500.0, min(500.0, total)))))
            if len(shares) > 500_000:
                shares = {}
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
