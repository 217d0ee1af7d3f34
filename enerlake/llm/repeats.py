"""Long passages that occur more than once, found with a collection Burrows-Wheeler transform.

To find strings of ``length`` bytes that start in two places, it is enough to
compare texts around equal anchors: the k-gram with the smallest hash inside a
string is the same wherever the string stands. Every start belongs to one
anchor, and consecutive starts with one anchor form a segment. Only segments
whose anchor occurs again are looked at further.

Segments with equal anchors are aligned at the anchor and sorted column by
column from right to left: each round puts one more symbol in front of every
segment, updates their order (the positional form of the transform) and the
lengths of the prefixes that neighbours share. Neighbours that share
``length`` bytes mark a repeated string. Each round only reads the arrays of
the round before, from front to end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enerlake.llm.expressions import other_side, same_document, text_key
from enerlake.llm.rows import among
from enerlake.llm.texts import byte_table, packed, prefix_hash, powers, mix64, span_hash, text_slices
from enerlake.session import ensure_checkpoint_dir

ANCHOR = 32
#: Anchors with more different surroundings than this are not gathered in one task; their strings are counted one by one.
MOST_SURROUNDINGS = 20_000
BLOCK_SEGMENTS = 8_192

_, _CODES = byte_table(b"", fold_case=False)


def _least_positions(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the leftmost minimum among every ``width`` consecutive values."""
    n = len(values)
    bits = np.uint64(max(1, n.bit_length()))
    tagged = (values >> bits << bits) | np.arange(n, dtype=np.uint64)
    blocks = -(-n // width)
    grid = np.full(blocks * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    grid[:n] = tagged
    grid = grid.reshape(blocks, width)
    before = np.minimum.accumulate(grid, axis=1).reshape(-1)
    after = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    least = np.minimum(after[:n - width + 1], before[width - 1:n])
    return (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def anchored_segments(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Segments of all strings of ``length`` bytes inside the texts.

    ``doc``, ``start`` (in the text), ``n`` (strings in the segment), ``lead`` (bytes before
    the anchor), ``anchor`` and ``content`` (hashes) and ``times`` (the same segment this often in a row).
    """
    names = ("doc", "start", "n", "lead", "anchor", "content", "times")
    if len(data) < length:
        return {k: np.zeros(0, dtype=np.int64) for k in names}
    total = prefix_hash(data, _CODES)
    _, down = powers(len(total))
    grams = len(data) - ANCHOR + 1
    hashes = mix64((total[ANCHOR:] - total[:-ANCHOR]) * down[:grams])
    at = _least_positions(hashes, length - ANCHOR + 1)
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    start = np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + offsets[doc]
    if not len(start):
        return {k: np.zeros(0, dtype=np.int64) for k in names}
    anchor = at[start]
    first = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1]))))
    n = np.diff(np.concatenate((first, [len(start)])))
    doc, start, anchor = doc[first], start[first], anchor[first]
    content = span_hash(total, start, start + n - 1 + length)
    # A text that repeats itself in short periods gives the same segment again and again.
    new = np.ones(len(n), dtype=bool)
    new[1:] = (content[1:] != content[:-1]) | (n[1:] != n[:-1]) | (doc[1:] != doc[:-1])
    head = np.flatnonzero(new)
    times = np.diff(np.concatenate((head, [len(n)])))
    return {"doc": doc[head], "start": (start - offsets[doc])[head], "n": n[head], "lead": (anchor - start)[head],
            "anchor": hashes[anchor][head].view(np.int64), "content": content[head].view(np.int64), "times": times}


def segment_table(docs: DataFrame, length: int) -> DataFrame:
    names = ["start", "n", "lead", "anchor", "content", "times"]

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = anchored_segments(*packed(part.column("text")), length)
            owners = part.select(["doc_id", "text_key"]).take(pa.array(found["doc"]))
            kinds = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32()]
            yield pa.RecordBatch.from_arrays([*owners.columns, *[pa.array(found[k].astype(t.to_pandas_dtype()), t)
                                                                 for k, t in zip(names, kinds)]],
                                             names=["doc_id", "text_key", *names])

    return docs.mapInArrow(listed, "doc_id long, text_key long, start int, n int, lead int, anchor long, content long, times int")


def repeated_starts(segments: list[bytes], leads: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Which starts of each segment begin a string of ``length`` bytes that another segment of its group shares.

    One row per segment, one column per position relative to the anchor (column ``length`` - ``ANCHOR`` is the anchor).
    """
    m, before = len(segments), length - ANCHOR
    sizes = np.array([len(s) for s in segments])
    width = before + length
    text = np.full((m, width), -1, dtype=np.int16)
    data = np.frombuffer(b"".join(segments), dtype=np.uint8)
    row = np.repeat(np.arange(m), sizes)
    text[row, np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(before - leads, sizes)] = data
    text = np.ascontiguousarray(text.T)
    found = np.zeros((before + 1, m), dtype=bool)
    order = np.argsort(groups, kind="stable")
    shared = np.zeros(m, dtype=np.int32)  # bytes that the segment has in common with the one before it in the order
    for column in range(width - 1, -1, -1):
        symbol = text[column][order]
        key = groups[order] * 257 + symbol + 1
        moved = np.argsort(key, kind="stable")
        left, right = moved[:-1], moved[1:]
        joined = np.flatnonzero((key[left] == key[right]) & (symbol[right] >= 0))
        now = np.zeros(m, dtype=np.int32)
        a, b = left[joined], right[joined]
        near = b == a + 1
        now[joined[near] + 1] = shared[b[near]] + 1
        if not near.all():
            # Between former neighbours' neighbours the least common prefix counts.
            spans = np.stack((a[~near] + 1, b[~near] + 1), axis=1).reshape(-1)
            least = np.minimum.reduceat(np.append(shared, 0), spans)[::2]
            now[joined[~near] + 1] = least + 1
        order, shared = order[moved], now
        if column <= before:
            long = np.flatnonzero(now >= length)
            found[column, order[long]] = found[column, order[long - 1]] = True
    return found.T


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _repeats_in_segments(segments: DataFrame, length: int) -> DataFrame:
    """For each different segment (``anchor``, ``content``) the ranges of starts (``runs``) that are repeated."""
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(rows: list[tuple]) -> pa.RecordBatch:
            # A segment that occurs more than once goes in twice and so meets itself.
            twice = [r for r in rows for _ in range(min(2, r[3]))]
            first = np.cumsum([0] + [min(2, r[3]) for r in rows[:-1]])
            _, groups = np.unique([r[0] for r in twice], return_inverse=True)
            leads = np.array([r[2] for r in twice])
            found = repeated_starts([r[4] for r in twice], leads, groups, length)[first]
            out = []
            for r, flags in zip(rows, found):
                begin = length - ANCHOR - r[2]
                out.append([{"first": a - begin, "last": b - begin} for a, b in _runs(flags)])
            kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
            keep = pa.array([bool(x) for x in out])
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows]),
                                               pa.array(out, kind)], names=["anchor", "content", "runs"]).filter(keep)

        rows: list[tuple] = []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "content", "lead", "copies", "bytes"))):
                if len(rows) >= BLOCK_SEGMENTS and row[0] != rows[-1][0]:
                    yield block(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield block(rows)

    return (segments.select("anchor", "content", "lead", "copies", "bytes")
            .repartition("anchor").sortWithinPartitions("anchor", "content")
            .mapInArrow(marked, "anchor long, content long, runs array<struct<first: int, last: int>>"))


def _strings_one_by_one(places: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Repeated starts of segments around very frequent anchors, from a hash of every single string."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            data, offsets = packed(part.column("text"))
            total = prefix_hash(data, _CODES)
            for i, (doc, key, segments) in enumerate(zip(*(part.column(c).to_pylist() for c in ("doc_id", "text_key", "segments")))):
                start = np.concatenate([np.arange(s["start"], s["start"] + s["n"] * s["times"]) for s in segments])
                at = start + offsets[i]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([doc] * len(at), pa.int64()), "text_key": [key] * len(at),
                    "first": pa.array(start.astype(np.int32)), "string": span_hash(total, at, at + length).view(np.int64)})

    own = other_side(places.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "n", "times")).alias("segments")))
    strings = (texts.join(own, same_document()).select("doc_id", "text_key", "text", "segments")
               .mapInArrow(listed, "doc_id long, text_key long, first int, string long"))
    again = strings.groupBy("string").count().where("count > 1").select("string")
    return strings.join(again, "string").select("doc_id", "text_key", "first", (F.col("first") + 1).alias("last"))


def _united(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = []
        for found in batch.column("found").to_pylist():
            merged: list[list[int]] = []
            for first, last in sorted((r["first"], r["last"] - 1 + length) for r in found or ()):
                if merged and first <= merged[-1][1]:
                    merged[-1][1] = max(last, merged[-1][1])
                else:
                    merged.append([first, last])
            spans.append([{"start": a, "end": b} for a, b in merged])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays([*batch.select(["doc_id", "text_key"]).columns, pa.array(spans, kind)],
                                         names=["doc_id", "text_key", "spans"])


def repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Bytes of each document that lie in a string of ``length`` bytes that also starts elsewhere.

    "Elsewhere" is any other place of the collection, in the same document
    too; overlapping places count. Texts are taken as UTF-8 and no string
    crosses documents. Returns one row per document with repeated passages:
    ``doc_id``, ``text_key`` and ``spans`` (maximal ranges of bytes, ``end``
    exclusive, in order). Null texts are empty; texts under ``length`` bytes
    cannot repeat. Rows with equal id and text are separate documents that
    repeat each other and share one result row.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
    places = segment_table(texts, length).checkpoint()
    again = places.groupBy("anchor").agg(F.sum("times").alias("_n")).where("_n > 1").select("anchor").checkpoint()
    places = among(places, again, "anchor").checkpoint()
    different = (places.groupBy("anchor", "content")
                 .agg(F.sum("times").alias("copies"), F.min(F.struct("doc_id", "text_key", "start", "n", "lead")).alias("at"))
                 .checkpoint())
    crowded = different.groupBy("anchor").count().where(F.col("count") > MOST_SURROUNDINGS).select("anchor").checkpoint()
    usual = among(different, crowded, "anchor", "left_anti")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            data, offsets = packed(part.column("text"))
            buffer = data.tobytes()
            for i, segments in enumerate(part.column("segments").to_pylist()):
                pieces = [buffer[offsets[i] + s["start"]:offsets[i] + s["start"] + s["n"] - 1 + length] for s in segments]
                yield pa.RecordBatch.from_pydict({k: [s[k] for s in segments] for k in ("anchor", "content", "lead", "copies")}
                                                 | {"bytes": pa.array(pieces, pa.binary())})

    wanted = other_side(usual.select("anchor", "content", "copies", "at.*").groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("anchor", "content", "lead", "copies", "start", "n")).alias("segments"))).checkpoint()
    # Rows with equal id and text would hand in their segments twice, which changes nothing.
    segments = texts.join(wanted, same_document()).select("text", "segments").mapInArrow(cut, "anchor long, content long, lead long, copies long, bytes binary")
    marks = _repeats_in_segments(segments, length)

    whole = (F.col("times") > 1)
    found = (places.join(marks, ["anchor", "content"])
             .select("doc_id", "text_key", F.explode(F.when(whole, F.array(F.struct(
                 F.col("start").alias("first"), (F.col("start") + F.col("n") * F.col("times")).alias("last"))))
                 .otherwise(F.transform("runs", lambda r: F.struct((r["first"] + F.col("start")).alias("first"),
                                                                  (r["last"] + F.col("start")).alias("last"))))).alias("r"))
             .select("doc_id", "text_key", "r.*"))
    if crowded.head(1):
        found = found.union(_strings_one_by_one(among(places, crowded, "anchor"), texts, length))
    return (found.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "last")).alias("found"))
            .mapInArrow(lambda batches: _united(batches, length),
                        "doc_id long, text_key long, spans array<struct<start: int, end: int>>"))


def without_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Adds ``kept`` (the bytes left without repeated passages) and ``spans`` (the removed ranges) to ``docs``.

    See ``repeated_passages``. ``kept`` is binary, because a range can begin
    or end inside a character. All occurrences are removed. Input columns of these names
    and ``text_key`` are replaced.
    """
    spans = other_side(repeated_passages(docs, length))
    keyed = docs.drop("kept", "spans").withColumn("text_key", text_key())
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    ends = F.concat(F.array(F.lit(0)), F.transform("spans", lambda s: s["end"]))
    starts = F.concat(F.transform("spans", lambda s: s["start"]), F.array(F.octet_length("text")))
    left = F.aggregate(F.arrays_zip(ends.alias("a"), starts.alias("b")), F.lit(b""), lambda kept, r: F.concat(
        kept, F.substring(data, r["a"] + 1, r["b"] - r["a"])))
    return (keyed.join(spans, same_document(), "left").drop("_doc", "_text", "text_key")
            .withColumn("kept", F.when(F.col("spans").isNull(), data).otherwise(left))
            .withColumn("spans", F.coalesce("spans", F.array().cast("array<struct<start: int, end: int>>"))))
