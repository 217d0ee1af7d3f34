"""Benchmark passages in training documents, found through a positional index.

The index stores where a term stands in the documents. A benchmark phrase is
looked up from its rarest term: that term's places, moved back by its offset
in the phrase, are the possible starts, and they must agree with the places
of the second rarest term. What is left is compared word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enerlake.llm.expressions import let, lower_ascii, other_side, same_document, text_key
from enerlake.session import ensure_checkpoint_dir

#: 0-9, a-z and everything beyond ASCII; listing what belongs to words is many times faster than excluding the rest.
_WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"

#: Up to this many distinct benchmark phrases (some 20 MB), or different terms of them, are sent to every executor; more are joined by shuffle.
BROADCAST_PHRASES, BROADCAST_TERMS = 100_000, 1_000_000


def words_of(text: str = "text") -> Column:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return F.regexp_extract_all(lower_ascii(F.coalesce(F.col(text), F.lit(""))), F.lit(_WORD), F.lit(0))


def benchmark_phrases(items: DataFrame, size: int) -> DataFrame:
    """Distinct runs of ``size`` words with the items they occur in; shorter items are one phrase."""
    listed = items.select("item_id", words_of().alias("_words")).where(F.size("_words") > 0)
    runs = let(F.col("_words"), lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - size + 1, F.lit(1))), lambda i: F.slice(w, i, size)))
    return listed.select("item_id", F.explode(runs).alias("phrase")).distinct()


def _with_terms(rows: DataFrame, terms: DataFrame, few: bool) -> DataFrame:
    return rows.join(F.broadcast(terms) if few else terms, "term")


def positional_index(docs: DataFrame, terms: DataFrame, few: bool) -> DataFrame:
    """Places (``doc_id``, ``text_key``, ``at``) of the given terms in all documents."""
    places = docs.select("doc_id", text_key().alias("text_key"), F.posexplode(words_of()).alias("at", "term"))
    return _with_terms(places, terms, few)


def match_benchmark(docs: DataFrame, items: DataFrame, size: int = 10, slack: int = 1) -> DataFrame:
    """Exact phrase and proximity matches of benchmark items in documents.

    Returns one row per document: ``doc_id``, ``text_key``, ``n_words``,
    ``n_hit`` (words inside any exact match), ``items`` (ids of the items
    with exact matches, sorted as strings), ``phrases`` (start and end of each
    exact match) and ``near`` (start and end of each stretch that holds at
    least four fifths of a phrase's words, its rarest two within ``slack`` words of
    their distance in the phrase). A null or empty text has no words. Items
    without words match nothing; those without id count for all but ``items``. Rows that share an id are told apart
    by their text; rows equal in both give equal rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    in_items = benchmark_phrases(items, size).checkpoint()
    phrases = in_items.select("phrase").distinct().withColumn("phrase_id", F.monotonically_increasing_id()).checkpoint()
    offsets = phrases.select("phrase_id", F.posexplode("phrase").alias("offset", "term"))
    vocabulary = offsets.select("term").distinct().checkpoint()
    few, few_terms = phrases.count() <= BROADCAST_PHRASES, vocabulary.count() <= BROADCAST_TERMS

    # Without a broadcast, words are counted before they are joined, so a frequent one is a single row by then.
    words = docs.select(F.explode(words_of()).alias("term"))
    counts = (_with_terms(words, vocabulary, True).groupBy("term").count() if few_terms else
              _with_terms(words.groupBy("term").count(), vocabulary, False))
    rarity = Window.partitionBy("phrase_id").orderBy("count", "offset")
    # Phrases with a term that no document has drop out with the inner join.
    known = offsets.join(counts.checkpoint(), "term", "left").withColumn("_rank", F.row_number().over(rarity))
    ranked = (known.groupBy("phrase_id")
              .agg(F.min(F.coalesce("count", F.lit(0))).alias("_least"),
                   F.max(F.when(F.col("_rank") == 1, F.struct("term", "offset"))).alias("first"),
                   F.max(F.when(F.col("_rank") == 2, F.struct("term", "offset"))).alias("second"))
              .where("_least > 0").drop("_least").checkpoint())
    needed = (ranked.select(F.explode(F.array("first.term", "second.term")).alias("term"))
              .where("term is not null").distinct())
    index = positional_index(docs, needed, few_terms).checkpoint()

    starts = (index.join(F.broadcast(ranked) if few else ranked, F.col("term") == F.col("first.term"))
              .select("doc_id", "text_key", "phrase_id", (F.col("at") - F.col("first.offset")).alias("start"), "second"))
    alone = starts.where("second is null").select("doc_id", "text_key", "phrase_id", "start")
    places = other_side(index.select("doc_id", "text_key", F.col("term").alias("_term"), F.col("at").alias("_at")))
    both = (starts.where("second is not null")
            .withColumn("_shift", F.explode(F.sequence(F.lit(-slack), F.lit(slack))))
            .join(places, same_document() & (F.col("second.term") == F.col("_term"))
                  & (F.col("start") + F.col("second.offset") + F.col("_shift") == F.col("_at")), "left_semi")
            .select("doc_id", "text_key", "phrase_id", "start"))
    possible = (alone.union(both).join(phrases, "phrase_id")
                .groupBy("doc_id", "text_key")
                .agg(F.collect_set(F.struct("start", "phrase_id", "phrase")).alias("possible")))

    def stretch(words: Column, start: Column, n: Column) -> Column:
        return F.slice(words, F.greatest(start, F.lit(0)) + 1, n)

    def checked(words: Column) -> Column:
        return F.transform("possible", lambda c: F.struct(
            c["start"].alias("start"), (c["start"] + F.size(c["phrase"])).alias("end"), c["phrase_id"].alias("phrase_id"),
            ((c["start"] >= 0) & (stretch(words, c["start"], F.size(c["phrase"])) == c["phrase"])).alias("exact"),
            (F.size(F.array_intersect(stretch(words, c["start"] - slack, F.size(c["phrase"]) + 2 * slack), c["phrase"]))
             >= 0.8 * F.size(F.array_distinct(c["phrase"]))).alias("near")))

    def spans(kept: Column) -> Column:
        return F.transform(kept, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end")))

    texts = docs.select("doc_id", "text", text_key().alias("text_key"))
    found = (texts.join(other_side(possible), same_document())
             .select("doc_id", "text_key", let(words_of(), checked).alias("_all"))
             .dropDuplicates(["doc_id", "text_key"])
             .withColumn("_exact", F.filter("_all", lambda m: m["exact"]))
             .select("doc_id", "text_key", "_exact", spans(F.sort_array("_exact")).alias("phrases"),
                     spans(F.sort_array(F.filter("_all", lambda m: ~m["exact"] & m["near"]))).alias("near"),
                     F.size(F.array_distinct(F.flatten(F.transform(
                         "_exact", lambda m: F.sequence(m["start"], m["end"] - 1))))).cast("long").alias("n_hit"))
             .checkpoint())
    owners = in_items.join(phrases, "phrase").select("phrase_id", "item_id")
    named = (found.select("doc_id", "text_key", F.explode("_exact.phrase_id").alias("phrase_id"))
             .join(owners, "phrase_id").groupBy("doc_id", "text_key")
             .agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    rows = docs.select("doc_id", text_key().alias("text_key"),
                       F.regexp_count(lower_ascii(F.coalesce("text", F.lit(""))), F.lit(_WORD)).cast("long").alias("n_words"))
    matched = (found.join(other_side(named), same_document(), "left")
               .select("doc_id", "text_key", "n_hit", "items", "phrases", "near"))
    empty = F.array().cast("array<struct<start: int, end: int>>")
    return (rows.join(other_side(matched), same_document(), "left")
            .select("doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.coalesce("phrases", empty).alias("phrases"), F.coalesce("near", empty).alias("near")))


def without_benchmark(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """The documents that hold no phrase of ``size`` words of any benchmark item, all columns kept."""
    hit = match_benchmark(docs, items, size, slack=0).where("n_hit > 0").select("doc_id", "text_key")
    return docs.join(other_side(hit), same_document(text_key()), "left_anti")
