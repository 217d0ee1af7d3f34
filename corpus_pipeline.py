"""From raw documents to training batches: quality, repeated lines, near duplicates, benchmark passages, packing.

Every stage takes the documents that the stage before it kept and, but for
the last, returns documents with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enerlake.llm.contamination import without_benchmark
from enerlake.llm.lines import remove_repeated_lines
from enerlake.llm.near_duplicates import without_near_duplicates
from enerlake.llm.packing import pack_by_length
from enerlake.llm.quality import learn_quality, score_quality
from enerlake.session import work_dir
from enerlake.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the classifier, trained on ``labels``, scores below 0.5."""
    model = learn_quality(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).where("score >= 0.5").select(docs.columns)


def keep_lines_once(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out repeated lines, and documents of which nothing else is left; ``n_chars`` follows the text."""
    found = remove_repeated_lines(docs).where(r"n_removed = 0 or text rlike '\\S'")
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that quote ten or more words in a row of a ``benchmark`` item."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assigns what is left to training batches of similar length."""
    return pack_by_length(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("repeated_lines", keep_lines_once),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_texts", drop_benchmark_texts),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written as Parquet and read by the next stage."""
    folder = work_dir(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
