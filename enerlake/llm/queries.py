"""Corpus jobs over a folder of tables: each applies one operator to the whole ``documents`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enerlake.llm import contamination, fingerprints, languages, licenses, lines, near_duplicates, packing, quality, repeats, shards
from enerlake.session import work_dir
from enerlake.tables import read_table


def held_out_share(parts: int, held: int) -> Column:
    """True for the documents kept back from learning: one part in ``parts`` by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == held, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels")
    model = quality.learn_quality(docs, labels.where(~held_out_share(3, 1)))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out_share(3, 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written in random order to 24 shards, and where each one went."""
    docs = read_table(spark, folder, "documents")
    placed = shards.shuffle_into_shards(docs, work_dir(spark, "document_shards"))
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                         F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language and language mixture of every document; a quarter of the labels is held out."""
    docs = read_table(spark, folder, "documents")
    model = languages.learn_languages(docs.where(~held_out_share(4, 2)).select("text", "lang"))
    found = languages.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out_share(4, 2).alias("held_out"), "lang_pred", "score", "languages")


def length_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Training batches of similar length for all documents."""
    return packing.pack_by_length(read_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and how it reacts to replacing the text's second half.

    The replacement comes from the next document in descending ``doc_id``, so
    ``near_edited`` shows the likeness left by a half-changed text and
    ``near_next`` the likeness of unrelated neighbours.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = fingerprints.with_next_document(fingerprints.fingerprint(docs), ["text", "signature"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    changed = (pairs.select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("text"),
                            "fingerprint", F.col("signature").alias("_own"), "next_signature"))
    both = fingerprints.fingerprint(changed.withColumnRenamed("fingerprint", "_fingerprint"))
    return both.select("doc_id", "n_chars", F.sha2("text", 256).alias("edited_sha256"),
                       F.col("_fingerprint").alias("fingerprint"), F.col("fingerprint").alias("edited_fingerprint"),
                       fingerprints.likeness(F.col("_own"), F.col("signature")).alias("near_edited"),
                       fingerprints.likeness(F.col("_own"), F.col("next_signature")).alias("near_next"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices in every document; ``score`` is the share of its words inside them."""
    found = licenses.scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    named = F.filter("matches", lambda m: m["label"].isin(*licenses.MENTIONS))
    labels = lambda kept: F.array_join(F.array_sort(F.array_distinct(F.transform(kept, lambda m: m["label"]))), ",")
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        "matches", lambda m: F.sequence(m["start"], m["end"] - 1)))))
    return found.select("doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
                        F.array_min(F.transform(named, lambda m: m["start"])).alias("first_word"),
                        F.array_max(F.transform(named, lambda m: m["start"])).alias("last_word"),
                        labels(named).alias("base_labels"), labels(F.col("matches")).alias("labels"),
                        (covered / F.greatest("n_words", F.lit(1))).alias("score"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words and more in every document."""
    found = contamination.match_benchmark(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near").cast("long").alias("n_near"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 per cent of their four-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), size=4, percent=80)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Texts of all documents with each repeated or slightly varied line kept once."""
    found = lines.remove_repeated_lines(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_removed", "text")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that start more than once in the corpus."""
    found = repeats.without_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
