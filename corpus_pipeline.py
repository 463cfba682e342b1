"""Clean a corpus for training: five stages, each written as Parquet and read by the next.

Every stage takes (spark, docs, corpus folder) and returns the documents it keeps with the
columns they came with; the last one returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import bpe, decontaminate, line_dedup, near_dup, toxicity
from marquee.llm.queries import tokenizer_file
from marquee.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are more likely harmless than toxic."""
    weights = toxicity.train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    toxic = toxicity.score(docs, weights).filter("score >= 0.5").select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those with nothing else go."""
    left = line_dedup.deduplicate(docs).filter(r"n_deleted_words = 0 or text rlike '\\S'")
    return left.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    spare = near_dup.groups(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(spare, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item."""
    found = decontaminate.find_items(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return docs.join(found.filter(F.size("hits") > 0).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """doc_id, token ids and their number."""
    return bpe.encode(docs.select("doc_id", "text"), tokenizer_file()).select("doc_id", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns what the last one wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
