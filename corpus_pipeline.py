"""Turn raw documents into a training corpus, one stored stage after the other.

Toxic documents go, then repeated lines, near-copies and documents that hold
benchmark passages; what is left is put into a mixed order.  Each stage takes
(spark, docs, folder of tables) and returns documents.

    from corpus_pipeline import run
    run(spark, "/data/corpus").orderBy("mix_position").write.parquet("/data/training")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgclock.llm import decontaminate, line_dedup, mixing, near_dedup, toxicity
from msgclock.session import scratch_path
from msgclock.sources.tables import read_table


def without_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the classifier finds toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each group of near-equal lines, and bring n_chars up to date.

    A document all of whose lines stand elsewhere has nothing left and goes."""
    kept = line_dedup.drop_repeated_lines(docs, drop_emptied=True)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return near_dedup.keep_one_of_near_copies(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def in_mixed_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its place in a mix of the sources."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line dedup", without_repeated_lines),
    ("near-copies", without_near_copies),
    ("decontamination", without_benchmark_passages),
    ("mixing", in_mixed_order),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each is stored in the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
