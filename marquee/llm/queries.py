"""The operators applied to a corpus folder with ``documents``, ``labels``, ``benchmark`` and ``pages``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import bpe, decontaminate, line_dedup, lm_score, near_dup, pii, quality, substring_dedup, toxicity, url_filter, warc
from marquee.session import run_dir

URL_RULES = [("block", "net", ""), ("allow", "example.net", "en/"), ("block", "example.com", "de/"), ("allow", "org", "fr/")]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(doc_id: str = "doc_id") -> Column:
    """A document's fifth of the corpus, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5, F.lit(0))


def tokenizer_file() -> str:
    """The tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.digests(_table(spark, root, "documents"), tokenizer_file())


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that earlier ones have."""
    return line_dedup.deduplicate(_table(spark, root, "documents"))


def contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items each document repeats, and how much of it they cover."""
    found = decontaminate.find_items(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and whether it is kept."""
    found = near_dup.groups(_table(spark, root, "documents"), percent=85)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data and disclosing terms in every document."""
    return pii.listed(pii.find(_table(spark, root, "documents")))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of the corpus."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    weights = toxicity.train(docs, labels.filter(_fold() != 0))
    scored = toxicity.score(docs, weights)
    return scored.select("doc_id", (_fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def text_probability(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model of four fifths of the corpus."""
    docs = _table(spark, root, "documents")
    found = lm_score.score(docs, docs.filter(_fold() != 1))
    return found.select("doc_id", (_fold() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC and report each record as it is read back."""
    path = run_dir(spark, "warc")
    warc.write(_table(spark, root, "pages"), path, compression="gzip")
    records = warc.read(spark, path).filter("type <> 'gap'")

    def page(c: str) -> Column:
        return F.regexp_extract(c, "<urn:page:(-?[0-9]+)>", 1).try_cast("long")

    digest = F.regexp_replace("digest", "^sha256:", "")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the template of its path."""
    return url_filter.judge(_table(spark, root, "pages"), URL_RULES)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and whether it is good enough to keep."""
    return quality.verdicts(_table(spark, root, "documents"))


def repeated_windows(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 20-word windows that start earlier in the corpus."""
    left = substring_dedup.deduplicate(_table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
