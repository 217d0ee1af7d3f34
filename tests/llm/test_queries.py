"""Corpus jobs over whole tables, against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from enerlake.llm import queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha256(data: bytes | str) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_bytes_in_repeated_strings_go(spark, folder, texts):
    size, raw = 400, {doc: text.encode() for doc, text in texts.items()}
    names = {doc: [hash(data[i:i + size]) for i in range(len(data) - size + 1)] for doc, data in raw.items()}
    counts = Counter(name for found in names.values() for name in found)
    rows = {r["doc_id"]: r for r in queries.documents_without_repeated_passages(spark, folder).collect()}
    for doc, data in raw.items():
        edges = [0] * (len(data) + 1)
        for i, name in enumerate(names[doc]):
            if counts[name] > 1:
                edges[i] += 1
                edges[i + size] -= 1
        depth, gone = 0, []
        for edge in edges[:-1]:
            depth += edge
            gone.append(depth > 0)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        assert (rows[doc]["n_bytes"], rows[doc]["n_removed"], rows[doc]["n_spans"], rows[doc]["kept_sha256"]) == (
            len(data), sum(gone), spans, sha256(bytes(b for b, g in zip(data, gone) if not g)))


def test_shards_are_even_and_without_gaps(spark, folder, texts):
    rows = queries.document_shards(spark, folder).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == Counter(
        (doc, len(text.encode()) + 8, zlib.crc32(text.encode())) for doc, text in texts.items())
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert set(slots) <= set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(len(slots.get(i, [])) for i in range(24)) <= 1


def test_edited_texts_and_their_fingerprints(spark, folder, texts):
    order = sorted(texts, reverse=True)
    rows = {r["doc_id"]: r for r in queries.document_fingerprints(spark, folder).collect()}
    for doc, after in zip(order, order[1:] + order[:1]):
        half = len(texts[doc]) // 2
        assert rows[doc]["edited_sha256"] == sha256(texts[doc][:len(texts[doc]) - half] + texts[after][:half])
        assert 0 <= rows[doc]["near_edited"] <= 1 and 0 <= rows[doc]["near_next"] <= 1
    by_text = {}
    for doc, text in texts.items():
        by_text.setdefault(text, set()).add(rows[doc]["fingerprint"])
    assert all(len(found) == 1 for found in by_text.values())


def test_places_of_license_names(spark, folder, texts):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    for r in queries.license_labels(spark, folder).collect():
        words = WORD.findall(lower(texts[r["doc_id"]]))
        found = [(i, label) for i in range(len(words)) for phrase, label in phrases.items() if tuple(words[i:i + len(phrase)]) == phrase]
        at = [i for i, _ in found]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == (
            len(words), len(found), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in found})))
        assert set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


def test_words_inside_benchmark_windows(spark, folder, texts):
    windows = {}
    for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        words = WORD.findall(lower(r["text"] or ""))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(str(r["item_id"]))
    sizes = {len(w) for w in windows}
    hits = 0
    for r in queries.benchmark_matches(spark, folder).collect():
        words, hit, items = WORD.findall(lower(texts[r["doc_id"]])), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) == (
            len(words), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit))
        hits += bool(hit)
    assert hits


def test_groups_of_near_duplicates(spark, folder, texts):
    sets = {}
    for doc, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[doc] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {doc: doc for doc in texts}
    for _ in range(3):
        for a in texts:
            for b in texts:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = queries.near_duplicate_documents(spark, folder).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        doc: (len(sets[doc]), group[doc], group[doc] == doc) for doc in texts}


def test_held_out_labels_and_languages_are_predicted(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    scored = [r for r in queries.quality_scores(spark, folder).collect() if r["held_out"] and labels.get(r["doc_id"]) is not None]
    assert sum(r["predicted"] == labels[r["doc_id"]] for r in scored) > 0.95 * len(scored) > 50
    langs = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    found = [r for r in queries.document_languages(spark, folder).collect() if r["held_out"] and langs[r["doc_id"]]]
    assert sum(r["lang_pred"] == langs[r["doc_id"]] for r in found) > 0.95 * len(found) > 100


def test_pipeline_drops_what_each_stage_is_for(spark, scratch, babble):
    """Made-up documents: clean ones, junk, copies, and one that quotes a benchmark item."""
    rng = random.Random(9)
    clean = [f"{babble(60, i).capitalize()}. {babble(50, 500 + i).capitalize()}." for i in range(60)]
    junk = [" ".join(rng.choices(["$$$", "!!!", "BUY", "***", "click", "&&&"], k=80)) for _ in range(60)]
    item = babble(25, 4242)
    near = clean[0].rsplit(" ", 2)[0] + " changed ending."
    quoting = f"{babble(40, 77).capitalize()}. {item}. {babble(40, 78)}."
    texts = [*clean, *junk, clean[1], near, quoting, None]
    folder = os.path.join(scratch, f"corpus-{rng.random()}")
    rows = [(i, t, "en", "made-up", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    assert kept - {123} == set(range(60))  # 120 to 122 are the copy, the near copy and the quotation
