"""CSV deliveries too large for one task, read in blocks by many.

A file's lines are spread over its blocks, so no task knows how many lines
come before its own. The lines of each block are counted first, and running
sums give every block its first line number. From there on each line is
parsed on its own, by the same rules as in files that are parsed whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enerlake.sources import landing as ld
from enerlake.specs import CsvDataset


def numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``path``, ``modificationTime``, ``length``, ``line_no`` (from 1) and the bytes (``content``) of every line of the files."""
    lines = (spark.read.option("lineSep", "\n").text(list(paths))
             .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("modificationTime"),
                     F.col("_metadata.file_size").alias("length"), F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_id"), F.col("value").cast("binary").alias("content")))
    before = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
              .select("path", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_lines")))
    # One row per block of the files, so it is small beside their lines.
    return (lines.join(F.broadcast(blocks), ["path", "_block"])
            .withColumn("line_no", F.col("_lines") + F.col("_id") - F.col("_first") + 1).drop("_block", "_first", "_lines", "_id"))


def parse_large_files(spark: SparkSession, paths: Sequence[str], spec: CsvDataset) -> tuple[DataFrame, DataFrame]:
    """The typed rows of the files that are accepted, and a report of all, both as for files that are parsed whole.

    Quoted fields must not contain line breaks, as in every dialect here.
    """
    lines = numbered_lines(spark, paths)
    head = lines.where(F.col("line_no") == spec.header_line).withColumn(
        "content", F.concat(F.lit("\n" * (spec.header_line - 1)).cast("binary"), "content"))
    files = ld.parse_files(head, spec).select("path", "header", "missing")  # one row per file
    width = files.agg(F.max(F.size("header"))).first()[0] or 1
    text = F.regexp_replace(ld.decode_text(F.col("content"), spec.encoding), "\r$", "")
    data = (lines.where(F.col("line_no") > spec.header_line).withColumn("line", text).where(F.col("line").rlike(r"\S"))
            .join(F.broadcast(files), "path")
            .select("path", "modificationTime", "header", F.array(F.struct("line_no", "line", ld.line_values(F.col("line"), spec, width).alias("values")))
                    .alias("data")))
    counts = (data.withColumn("_empties", F.size(F.get(ld.empty_key_columns(spec), F.lit(0)))).groupBy("path")
              .agg(F.count(F.lit(1)).alias("rows"), F.max("_empties").alias("_empties")))
    accepted = (F.size("missing") == 0) & (F.coalesce("_empties", F.lit(0)) == 0)
    report = (files.join(counts, "path", "left")
              .select("path", F.lit(spec.name).alias("dataset"), F.when(accepted, "loaded").otherwise("rejected").alias("status"),
                      F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "missing").checkpoint())
    return ld.typed_rows(data.join(F.broadcast(report.select("path", "status")), "path"), spec), report
