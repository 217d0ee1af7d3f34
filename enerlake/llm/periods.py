"""Periodic runs: stretches of words that repeat themselves at a fixed distance.

Periods are searched one scale at a time, each twice as long as the one
before. For a scale, every text is cut into overlapping tiles a few periods
long. Tiles without any block of words that comes again at such a distance
hold no run and are left out at once. The others are dealt to all tasks and
solved on their own, with Z-functions at boundaries that no run of the scale
can avoid. What tiles find is grouped by text and period, and fragments that
touch are stitched into whole runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enerlake.llm.expressions import other_side, same_document, text_key
from enerlake.llm.texts import BLANK_SEPARATED, byte_table, packed, prefix_hash, running_hash, span_hash, text_slices, words

#: A run has so many words at least, and two periods.
SHORTEST = 12
#: The first scale holds all periods below this one.
FIRST = 16
#: Words between the starts of neighbouring tiles: so many of the longest period, and this number at least.
TILE_PERIODS, TILE_WORDS = 4, 512

_MEMBER, _CODES = byte_table(BLANK_SEPARATED, fold_case=False)

Scale = tuple[int, int, int, int]


def scales(n_words: int) -> Iterator[Scale]:
    """First period, first period of the next scale, block length and boundary distance, for texts of ``n_words``.

    Two periods of a run agree in at least max(period, 12 - period) places.
    So many places in a row always hold a whole aligned block and a boundary.
    """
    yield 1, FIRST, 3, 4
    first = FIRST
    while 2 * first <= n_words:
        yield first, 2 * first, first // 2, first
        first *= 2


def stride(scale: Scale) -> int:
    """Words from the start of a tile to that of the next one."""
    return max(TILE_PERIODS * scale[1], TILE_WORDS)


def repeating_blocks(hashes: np.ndarray, scale: Scale) -> np.ndarray:
    """Places of aligned blocks of words that come again at a distance of one of the scale's periods."""
    first, after, block, _ = scale
    n = len(hashes) - block + 1
    if n <= first:
        return np.zeros(0, dtype=np.int64)
    at = np.arange(n)
    named = span_hash(running_hash(hashes), at, at + block)
    rows = -(-n // block)
    # Beyond the end stands a value that no block has but by chance, and chance finds are sorted out by the tile.
    padded = np.concatenate((named, np.zeros(rows * block + after - n, dtype=np.uint64)))
    shifted = np.lib.stride_tricks.sliding_window_view(padded[first:], after - first)[::block][:rows]
    return np.flatnonzero((shifted == named[::block, None]).any(axis=1)) * block


def common_prefixes(text: list[int]) -> list[int]:
    """Z-function: how many items from each place on equal those from the start on."""
    n = len(text)
    found = [0] * n
    left = right = 0
    for i in range(1, n):
        k = min(right - i, found[i - left]) if i < right else 0
        if i + k >= right:
            while i + k < n and text[k] == text[i + k]:
                k += 1
            left, right = i, i + k
        found[i] = k
    return found


def _prime_factors(n: int) -> list[int]:
    found, factor = [], 2
    while factor * factor <= n:
        if n % factor == 0:
            found.append(factor)
            while n % factor == 0:
                n //= factor
        factor += 1
    return found + [n] * (n > 1)


def solve_tile(text: list[int], start: int, end: int, scale: Scale) -> Iterator[tuple[int, int, int]]:
    """Fragments (period, from, to) of runs near the boundaries from ``start`` to ``end`` in one tile.

    From ``from`` up to ``to`` each word equals the one a period later. A
    period that is a multiple of a shorter one is not reported.
    """
    first, after, _, step = scale
    found: dict[int, list[list[int]]] = {}
    for m in range(start, min(end, len(text)) + 1, step):
        ahead = common_prefixes(text[m:m + 2 * after])
        before = text[max(0, m - after):m][::-1]
        last = min(after - 1, len(text) - m)
        behind = common_prefixes([*before, -1, *text[max(0, m - after):m + last][::-1]])
        for period in range(first, last + 1):
            f = ahead[period] if period < len(ahead) else 0
            b = behind[len(before) + 1 + last - period] if before else 0
            if b + f < max(period, SHORTEST - period):
                continue
            if any(ahead[period // r] >= period - period // r for r in _prime_factors(period)):
                continue
            spans = found.setdefault(period, [])
            if spans and m - b <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], m + f)
            else:
                spans.append([m - b, m + f])
    return ((period, a, b) for period, spans in found.items() for a, b in spans)


def _tiles(docs: DataFrame) -> DataFrame:
    """The tiles with repeating blocks: their text, scale, place in the text and words as small numbers."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            data, offsets = packed(part.column("text"))
            starts, ends, bounds = words(data, offsets, _MEMBER)
            hashes, counts = span_hash(prefix_hash(data, _CODES), starts, ends), np.diff(bounds)
            rows: list[tuple[int, int, int, int, bytes]] = []
            for k, scale in enumerate(scales(int(counts.max()))):
                first, after, block, _ = scale
                long = np.flatnonzero(counts >= max(SHORTEST, 2 * first))
                if not len(long):
                    break
                held = np.concatenate(([0], np.cumsum(counts[long])))
                kept = hashes[np.repeat(np.isin(np.arange(len(counts)), long), counts)] if len(long) < len(counts) else hashes
                # A block that comes again only in the next text costs a tile for nothing, no more.
                blocks = repeating_blocks(kept, scale)
                doc = np.searchsorted(held, blocks, side="right") - 1
                tile = np.unique(np.stack((long[doc], (blocks - held[doc]) // stride(scale)), axis=1), axis=0)
                for d, t in tile.tolist():
                    begin = t * stride(scale)
                    a, b = max(0, begin - after), min(int(counts[d]), begin + stride(scale) + 2 * after)
                    names = np.unique(hashes[bounds[d] + a:bounds[d] + b], return_inverse=True)[1]
                    rows.append((d, k, begin, begin - a, names.astype("<u4").tobytes()))
            if rows:
                d, k, begin, inset, names = zip(*rows)
                owners = part.select(["doc_id", "text_key"]).take(pa.array(d))
                yield pa.RecordBatch.from_arrays(
                    [*owners.columns, pa.array(k, pa.int32()), pa.array(begin, pa.int64()), pa.array(inset, pa.int64()),
                     pa.array(names, pa.binary())], names=["doc_id", "text_key", "scale", "begin", "inset", "words"])

    return (docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
            .mapInArrow(cut, "doc_id long, text_key long, scale int, begin long, inset long, words binary"))


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owner: list[int] = []
        rows: list[tuple[int, int, int]] = []
        columns = (batch.column(c).to_pylist() for c in ("scale", "begin", "inset", "words"))
        for i, (k, begin, inset, names) in enumerate(zip(*columns)):
            first = FIRST << k - 1 if k else 1
            scale = (first, 2 * first, first // 2, first) if k else next(scales(0))
            text = np.frombuffer(names, "<u4").tolist()
            for period, a, b in solve_tile(text, inset, inset + stride(scale), scale):
                owner.append(i)
                rows.append((period, begin - inset + a, begin - inset + b))
        found = np.array(rows, dtype=np.int64).reshape(-1, 3)
        owners = batch.select(["doc_id", "text_key"]).take(pa.array(owner, pa.int64()))
        yield pa.RecordBatch.from_arrays([*owners.columns, *(pa.array(c) for c in found.T)],
                                         names=["doc_id", "text_key", "period", "first", "last"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every run of every text: ``doc_id``, ``text_key``, ``start``, ``length`` and ``period``, all counted in words.

    A run is a stretch of at least twelve words and two periods in which words
    one period apart are equal, as long as it can be; ``period`` is the smallest
    one. Rows with the same id and text have their runs once.
    """
    tiles = _tiles(docs).repartition("doc_id", "text_key", "scale", "begin")
    pieces = tiles.mapInArrow(_solved, "doc_id long, text_key long, period long, first long, last long")
    by_period = Window.partitionBy("doc_id", "text_key", "period").orderBy("first", "last")
    reached = F.max("last").over(by_period.rowsBetween(Window.unboundedPreceding, -1))
    stitched = (pieces.withColumn("_new", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int"))
                .withColumn("_run", F.sum("_new").over(by_period.rowsBetween(Window.unboundedPreceding, 0))))
    return (stitched.groupBy("doc_id", "text_key", "period", "_run").agg(F.min("first").alias("start"), F.max("last").alias("_last"))
            .select("doc_id", "text_key", "start", (F.col("_last") - F.col("start") + F.col("period")).alias("length"), "period"))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``runs`` of each text, and in ``collapsed`` only the first period of each run.

    Words are separated by ASCII white space and compared exactly. ``runs``
    is an array of (``start``, ``period``, ``length``) in that order, empty for
    texts without runs. ``collapsed`` has the words left, with one blank
    between them; null and blank texts give an empty one. Input columns with
    these names are replaced. An empty table gives an empty result.
    """
    def dropped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            left = []
            for text, runs in zip(batch.column("text"), batch.column("runs").to_pylist()):
                found = (text.as_py() or "").encode().split()
                if runs:
                    edges = np.zeros(len(found) + 1, dtype=np.int64)
                    for run in runs:
                        edges[run["start"] + run["period"]] += 1
                        edges[run["start"] + run["length"]] -= 1
                    found = [found[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                left.append(b" ".join(found).decode())
            yield batch.set_column(batch.num_columns - 1, "collapsed", pa.array(left, pa.string()))

    kept = [c for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    runs = (periodic_runs(docs).groupBy("doc_id", "text_key")
            .agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs")))
    # The text is sent inside its row only.
    rows = (docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col("doc_id").cast("long"), text_key().alias("text_key"))
            .join(other_side(runs), same_document(), "left")
            .select("row", "row.text", F.coalesce("runs", F.array().cast(runs.schema["runs"].dataType)).alias("runs"),
                    F.lit("").alias("collapsed")))
    return rows.mapInArrow(dropped, rows.schema).select("row.*", "runs", "collapsed")
