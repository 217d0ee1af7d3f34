"""Corpus jobs against brute force, exact expectations and odd rows, on small made-up texts."""

from __future__ import annotations

import os
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from enerlake.llm import (contamination, fingerprints, languages, licenses, lines, near_duplicates, packing, quality, repeats,
                          shards)
from enerlake.llm.graph import connected_components

EMPTY = "doc_id long, text string, lang string, source string, n_chars long"


def test_components_of_chain_star_and_pair(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 3), (5, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, **{100 + i: 100 for i in range(30)}, 3: 3, 7: 3}


@pytest.mark.parametrize("crowded", [20_000, 1])
def test_repeated_passages_equal_brute_force(documents, babble, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "MOST_SURROUNDINGS", crowded)
    shared = babble(30, 1)
    texts = [babble(20, 2) + shared + babble(9, 3), babble(5, 4) + shared, shared[:99], "ab" * 90, "é" * 70, babble(40, 5), None, ""]
    length, places = 100, {}
    raw = [(t or "").encode() for t in texts]
    for b in raw:
        for i in range(len(b) - length + 1):
            places[b[i:i + length]] = places.get(b[i:i + length], 0) + 1
    expected = {}
    for doc, b in enumerate(raw):
        gone = {p for i in range(len(b) - length + 1) if places[b[i:i + length]] > 1 for p in range(i, i + length)}
        expected[doc] = bytes(c for p, c in enumerate(b) if p not in gone)
    found = repeats.without_repeated_passages(documents(texts), length).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in found} == expected
    assert expected[5] == raw[5] and len(expected[1]) < len(raw[1])


def test_near_duplicates_equal_brute_force(documents, babble):
    words = babble(60, 1).split()
    texts = [" ".join(words), " ".join(words), " ".join(words[:58] + ["new", "end"]), " ".join(words[2:]), " ".join(words[20:]),
             babble(60, 2), "two words", "Two  words", None, " "]
    sets = [{tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set() for w in ((t or "").lower().split() for t in texts)]
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x & y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicates(documents(texts), size=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        i: (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))}


def test_lines_stay_once(documents, babble):
    line = babble(30, 1)
    varied = line.rsplit(" ", 1)[0] + " " + line.rsplit(" ", 1)[1].upper() + "!"
    own = [babble(12, i) for i in (2, 3)]
    found = lines.remove_repeated_lines(documents([f"{own[0]}\n{line}\n}}", f"{varied}\n}}\n{own[1]}", None, ""]))
    assert {r["doc_id"]: (r["text"], r["n_removed"]) for r in found.collect()} == {
        0: (f"{own[0]}\n{line}\n}}", 0), 1: (f"}}\n{own[1]}", 1), 2: (None, 0), 3: ("", 0)}


@pytest.mark.parametrize("n", [10, 20, 50])
def test_lines_with_changed_words_stay_once(documents, babble, n):
    line = babble(n, n).split()
    swapped = lambda k: " ".join(["new" if i % 5 == 2 and i // 5 < k else w for i, w in enumerate(line)])
    texts = [" ".join(line), swapped(1), swapped(n // 5), babble(n, 77), " ".join(babble(n // 5 + 1, 78).split() + line[n // 5 + 1:])]
    found = lines.remove_repeated_lines(documents(texts)).collect()
    assert {r["doc_id"]: r["n_removed"] for r in found} == {0: 0, 1: 1, 2: 1, 3: 0, 4: 0}


def test_table_rows_that_differ_in_one_number_stay_once(documents):
    rows = ["0 0 0 0 0 0 0 0 11 12 13 14 15 16", "0 0 0 0 0 0 0 0 21 22 23 24 25 26", "0 0 0 0 0 0 0 0 21 22 23 24 25 27"]
    found = lines.remove_repeated_lines(documents(rows)).collect()
    assert {r["doc_id"]: r["n_removed"] for r in found} == {0: 0, 1: 0, 2: 1}


def test_reordered_lists_are_compared_with_each_other(documents, babble):
    words = babble(20, 5).split()
    texts = [" ".join(w) for w in (words[::-1], words, words[:19] + ["new"])]
    found = lines.remove_repeated_lines(documents(texts)).collect()
    assert {r["doc_id"]: r["n_removed"] for r in found} == {0: 0, 1: 0, 2: 1}


def test_short_lines_and_lines_without_blanks_stay_once(documents):
    thai, chinese = "ภาษาไทยไม่มีช่องว่าง", "我们今天在公园里看见了一只白色的猫"
    texts = ["Read more", "}\n12\nread more!\n—", "}\n12\n—", thai, f"{thai}\nñ", "ñ\nown", chinese, chinese.replace("白", "黑"), "第一章", "第二章"]
    found = {r["doc_id"]: r["text"] for r in lines.remove_repeated_lines(documents(texts)).collect()}
    assert found == {**dict(enumerate(texts)), 1: "}\n12\n—", 4: "ñ", 5: "own", 7: ""}


def test_a_word_added_to_a_line_of_four(documents):
    texts = ["carry the heavy stone", "carry the very heavy stone", "carry a light stone"]
    found = {r["doc_id"]: r["n_removed"] for r in lines.remove_repeated_lines(documents(texts)).collect()}
    assert found == {0: 0, 1: 1, 2: 0}


def test_benchmark_items_without_id_count(spark, documents, babble):
    items = spark.createDataFrame([(None, babble(12, 3))], "item_id string, text string")
    docs = documents([babble(12, 3), babble(12, 4)])
    assert {r["doc_id"]: (r["n_hit"], r["items"]) for r in contamination.match_benchmark(docs, items).collect()} == {0: (12, []), 1: (0, [])}
    assert [r["doc_id"] for r in contamination.without_benchmark(docs, items).collect()] == [1]


def test_benchmark_phrases_and_hits(spark, documents, babble):
    item = babble(14, 9)
    middle = " ".join(item.split()[2:13]).upper()
    docs = documents([f"{babble(8, 1)} {middle}, {babble(5, 2)}", " ".join(item.split()[:9]), "tiny ITEM.", None])
    items = spark.createDataFrame([("a", item), ("b", "tiny item"), ("c", None), (None, item)], "item_id string, text string")
    found = {r["doc_id"]: (r["n_hit"], r["items"]) for r in contamination.match_benchmark(docs, items).collect()}
    assert found == {0: (11, ["a"]), 1: (0, []), 2: (2, ["b"]), 3: (0, [])}
    assert {r["doc_id"] for r in contamination.without_benchmark(docs, items).collect()} == {1, 3}


def test_license_templates(documents):
    docs = documents(["It is released under the MIT-License.", "released with the MIT license", "Licensed under the Apache License, 2.0",
                      "under the general public licence", None])
    found = {r["doc_id"]: sorted({m["label"] for m in r["matches"]}) for r in licenses.scan_licenses(docs).collect()}
    assert found == {0: ["mit", "mit-notice"], 1: ["mit"], 2: ["apache", "apache-2.0"], 3: [], 4: []}
    automaton = licenses.compile_template("x", 'a <<beginOptional>>b<<endOptional>> <<var;match=".{1,2}">> c')
    accepts = lambda text: automaton.match([w.encode() for w in text.split()], 0)
    assert [accepts(t) for t in ("a b x c", "a x y c", "a c", "a x y z c")] == [4, 4, None, None]


BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution.
"""
GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by
the Free Software Foundation, either version {} of the License, or (at your option) any later version."""


@pytest.mark.parametrize("label, text", [
    ("mit-text", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use,
copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies."""),
    ("bsd-2-clause", BSD + 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"'),
    ("bsd-3-clause", BSD + """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""),
    ("apache-2.0", "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("gpl-2.0", GNU.format("General Public License", "2")),
    ("gpl-3.0", GNU.format("General Public License", "3")),
    ("lgpl-2.1", GNU.format("Lesser General Public License", "2.1")),
    ("agpl-3.0", GNU.format("Affero General Public License", "3")),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("cc-by-sa-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc-nd-3.0", "Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported"),
])
def test_license_wording(documents, label, text):
    found = licenses.scan_licenses(documents([text])).first()["matches"]
    assert {m["label"] for m in found} - {*licenses.MENTIONS, "bsd-notice"} == {label}


def test_fingerprints_estimate_likeness(documents, babble):
    words = babble(900, 1).split()
    texts = [" ".join(words), " ".join(words[:600] + babble(300, 2).split()), babble(900, 3), None, ""]
    rows = fingerprints.with_next_document(fingerprints.fingerprint(documents(texts)), ["doc_id", "signature"], rows_together=2)
    found = {r["doc_id"]: r for r in rows.withColumn("near", fingerprints.likeness(F.col("signature"), F.col("next_signature"))).collect()}
    assert {k: r["next_doc_id"] for k, r in found.items()} == {0: 4, 1: 0, 2: 1, 3: 2, 4: 3}
    assert abs(found[1]["near"] - 0.5) < 0.15 and found[2]["near"] < 0.05 and found[4]["near"] == 1 and found[0]["near"] == 0


def test_boundaries_have_least_padding():
    histogram = {1: 5, 2: 9, 5: 3, 7: 8, 8: 1, 12: 4}
    from itertools import combinations
    padded = lambda bounds: sum(n * min(b for b in bounds if b >= k) for k, n in histogram.items())
    best = min(padded((*some, 12)) for some in combinations([1, 2, 5, 7, 8], 2))
    assert padded(packing.length_boundaries(histogram, 3)) == best


def test_batches_hold_every_piece_once(documents, babble):
    found = packing.pack_by_length(documents([babble(n, n) for n in (3, 40, 41, 250)] + [None]), max_length=100, buckets=2,
                                   token_budget=200).toPandas()
    assert found.groupby("doc_id")["length"].sum().to_dict() == {0: 3, 1: 40, 2: 41, 3: 250, 4: 0}
    batches = found.groupby(["bucket", "batch"])
    assert (batches.size() * batches["padded_length"].max() <= 200).all() and (found["length"] <= found["padded_length"]).all()


def test_languages_of_single_and_mixed_texts(spark, documents, babble):
    one = lambda n, seed: babble(n, seed, ("sha", "ing", "the", "and", "wo"))
    two = lambda n, seed: babble(n, seed, ("ê", "eau", "que", "lle", "oi"))
    known = spark.createDataFrame([(one(400, i), "x") for i in range(5)] + [(two(400, i), "y") for i in range(5)], "text string, lang string")
    model = languages.learn_languages(known)
    texts = [one(80, 50), two(80, 51), one(200, 52) + " " + two(100, 53), "123 ...", None]
    found = {r["doc_id"]: r for r in languages.identify_languages(documents(texts), model).collect()}
    assert [found[i]["lang_pred"] for i in range(5)] == ["x", "y", "x", "und", "und"]
    assert len(found[0]["languages"]) == 1 and set(found[2]["languages"]) == {"x", "y"}


def test_quality_on_held_out_texts(spark, documents, babble):
    texts = [babble(150, i) if i % 2 else babble(150, i).upper().replace(" ", "!! ") for i in range(120)]
    docs = documents(texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(500, None), (None, 1)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.learn_quality(docs, labels)).where("doc_id >= 80").collect()
    assert np.mean([(r["score"] >= 0.5) == bool(r["doc_id"] % 2) for r in scored]) >= 0.95


def test_shards_hold_all_rows_in_a_new_order(documents, scratch):
    docs = documents([f"text {i}" for i in range(101)])
    folder = lambda: os.path.join(scratch, f"shards-{uuid.uuid4().hex[:8]}")
    first, again = (shards.shuffle_into_shards(docs.repartition(n), folder(), 4, bucket_bytes=300).toPandas() for n in (2, 5))
    first, again = (x.sort_values(["shard", "slot"]).reset_index(drop=True) for x in (first, again))
    assert first["doc_id"].tolist() == again["doc_id"].tolist() != sorted(first["doc_id"])
    assert sorted(first["doc_id"]) == list(range(101)) and sorted(first.groupby("shard").size()) == [25, 25, 25, 26]
    assert all(list(g["slot"]) == list(range(len(g))) for _, g in first.groupby("shard"))


@pytest.mark.parametrize("name", ["repeats", "near", "lines", "benchmark", "licenses", "fingerprints", "packing", "languages", "quality",
                                  "shards"])
def test_odd_rows_empty_tables_and_clashing_columns(spark, odd, scratch, name):
    items = spark.createDataFrame([(1, "a benchmark item")], "item_id long, text string")
    labels = spark.createDataFrame([(4, 1), (5, 0)], "doc_id long, quality int")
    jobs = {
        "repeats": lambda d: repeats.without_repeated_passages(d),
        "near": near_duplicates.near_duplicates,
        "lines": lines.remove_repeated_lines,
        "benchmark": lambda d: contamination.match_benchmark(d, items),
        "licenses": licenses.scan_licenses,
        "fingerprints": fingerprints.fingerprint,
        "packing": packing.pack_by_length,
        "languages": lambda d: languages.identify_languages(d, languages.learn_languages(d)),
        "quality": lambda d: quality.score_quality(d, quality.learn_quality(d, labels)),
        "shards": lambda d: shards.shuffle_into_shards(d, os.path.join(scratch, f"odd-{uuid.uuid4().hex[:8]}"), 3),
    }
    clashing = odd.withColumns({c: F.lit("own") for c in ("score", "shard", "kept", "spans", "length", "text_key", "n_words", "component")})
    rows = odd.count()
    assert len(jobs[name](clashing).collect()) >= rows if name == "packing" else len(jobs[name](clashing).collect()) == rows
    assert jobs[name](spark.createDataFrame([], EMPTY)).collect() == []


def test_every_word_counts_for_how_common_it_is(documents):
    levels = lines.word_levels(documents(["one", "two two", "one " * 70_000, *["three"] * 40]))
    assert sorted(levels[levels > 0]) == [int(8 * np.log2(1 + n)) for n in (2, 40, 70_001)]


def test_search_keys_of_lines_are_packed_by_range(documents, babble):
    shared, own = babble(130, 1), [babble(20 + i, 2 + i) for i in range(40)]
    docs = documents([f"{shared}\n{line}\n{shared}" for line in own]).repartition(4)
    rows = lines.line_table(docs, 9, 0.8, lines.word_levels(docs)).toArrow()
    keys = lines.unpacked_keys(rows)
    wanted = {len(line.split()): len(line.split()) // 5 + 1 for line in [shared, *own]}
    assert keys.num_rows == sum(wanted.values())
    ranges = {(k & 0xFFFFFFFF) >> (32 - lines.RANGE_BITS) for k in keys.column("key").to_pylist()}
    assert ranges == set(rows.column("key").to_pylist()) and rows.num_rows <= 4 * len(ranges)
    found = list(zip(*(keys.column(c).to_pylist() for c in ("key", "n_words", "line_id", "odd"))))
    assert [x[:3] for x in found] == sorted({x[:3] for x in found})
    assert {n: sum(x[1] == n for x in found) for n in wanted} == wanted
    assert all(len(x[3]) == (32 if x[1] >= lines.LONG else 16) for x in found)
    assert len({x[2:] for x in found}) == len(wanted)
