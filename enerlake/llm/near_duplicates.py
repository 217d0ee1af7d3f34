"""Near-duplicate documents by a Hamming join of MinHash signatures.

A document is the set of its word shingles. Its signature keeps the low bits
of many minimum hashes; similar sets differ in few of them. To find all pairs
up to a given number of differences, the signature is cut into chunks. By the
pigeonhole principle one chunk of such a pair differs in at most one value, so
each chunk is listed once with each of its values left out, and the pair
meets in one of these lists. Further values weed out most pairs that are not
similar enough, and what is left is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enerlake.llm.graph import connected_components
from enerlake.llm.rows import among
from enerlake.llm.texts import (BLANK_SEPARATED, byte_table, mix64, packed, prefix_hash, seeded, shingle_hashes, span_hash,
                                text_slices, words)
from enerlake.session import ensure_checkpoint_dir

VALUES, CHUNK = 64, 4
#: Signature distance up to which pairs are looked at; up to 31 they would be sure to meet. A pair at
#: similarity 0.8 differs in 12.8 of 64 values on average and in more than 27 about once in 50,000 times.
MOST_DIFFERENT = 27
#: Values of 8 bits that are only compared, and the distance limit over all values, again for one lost pair in 50,000.
FURTHER, MOST_DIFFERENT_IN_ALL = 128, 62
#: Documents of a component that are compared in one task.
BLOCK = 2_000

_MEMBER, _CODES = byte_table(BLANK_SEPARATED)
_FACTORS = seeded(VALUES + FURTHER, 23) | np.uint64(1)


def distinct_shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, back to back, and the n + 1 offsets of the texts."""
    data, offsets = packed(column)
    starts, ends, doc_words = words(data, offsets, _MEMBER)
    hashes, bounds = shingle_hashes(span_hash(prefix_hash(data, _CODES), starts, ends), doc_words, size)
    for first, last in zip(bounds[:-1], bounds[1:]):
        hashes[first:last].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    return hashes[new], np.concatenate(([0], np.cumsum(new)))[bounds]


def signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``VALUES`` values of 16 and ``FURTHER`` of 8 bits per set, as bytes; the sets begin at ``starts`` and are not empty."""
    lowest = np.empty((len(starts), len(_FACTORS)), dtype=np.uint16)
    for k, factor in enumerate(_FACTORS):
        lowest[:, k] = (np.minimum.reduceat(hashes * factor, starts) >> np.uint64(20)).astype(np.uint16)
    return np.hstack((np.ascontiguousarray(lowest[:, :VALUES]).view(np.uint8), lowest[:, VALUES:].astype(np.uint8)))


def signature_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 16-bit and the 8-bit values of a column of signatures, one row each."""
    rows = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 2 * VALUES + FURTHER)
    return np.ascontiguousarray(rows[:, :2 * VALUES]).view(np.uint16), rows[:, 2 * VALUES:]


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit name of the set (``set_a``, ``set_b``) and its ``signature``."""
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            hashes, bounds = distinct_shingles(part.column("text"), size)
            counts = np.diff(bounds)
            used = np.flatnonzero(counts)
            names = np.zeros((2, len(counts)), dtype=np.uint64)
            values: list[bytes | None] = [None] * len(counts)
            if len(used):
                for i in (0, 1):
                    names[i, used] = np.add.reduceat(mix64(hashes + np.uint64(i + 1)), bounds[used])
                for at, row in zip(used, signatures(hashes, bounds[used])):
                    values[at] = row.tobytes()
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts.astype(np.int64)), pa.array(names[0].view(np.int64)),
                 pa.array(names[1].view(np.int64)), pa.array(values, pa.binary())],
                names=["doc_id", "n_shingles", "set_a", "set_b", "signature"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(described, "doc_id long, n_shingles long, set_a long, set_b long, signature binary"))


def _chunk_lists(sets: DataFrame) -> DataFrame:
    """Each set (``id``) under the ``key`` of every chunk with one value left out; ``key`` modulo ``VALUES`` is that value's place."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = (seeded(VALUES, 31) | np.uint64(1)).reshape(-1, CHUNK)
        for batch in batches:
            values = signature_values(batch.column("signature"))[0].astype(np.uint64)
            parts = (values.reshape(-1, VALUES // CHUNK, CHUNK) + np.uint64(1)) * weights
            mixed = mix64(parts)
            names = np.arange(VALUES, dtype=np.uint64).reshape(-1, CHUNK)
            keys = mix64(mixed.sum(axis=2, keepdims=True) - mixed + names) // np.uint64(VALUES) * np.uint64(VALUES) + names
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.reshape(-1).view(np.int64)), pa.array(np.repeat(batch.column("id").to_numpy(), VALUES))],
                names=["key", "id"])

    return sets.select("id", "signature").mapInArrow(listed, "key long, id long")


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough."""
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(iter([batch]), "text_a", 1 << 19):
                left, la = distinct_shingles(part.column("text_a"), size)
                right, ra = distinct_shingles(part.column("text_b"), size)
                keep = []
                for i in range(part.num_rows):
                    x, y = left[la[i]:la[i + 1]], right[ra[i]:ra[i + 1]]
                    common = len(x) + len(y) - len(np.union1d(x, y))
                    keep.append(common > 0 and 100 * common >= percent * (len(x) + len(y) - common))
                yield part.select(["a", "b"]).filter(pa.array(keep))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = among(docs.select(F.col("doc_id").cast("long"), "text"), ids, "doc_id")
    with_texts = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
                  .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
    return with_texts.select("a", "b", "text_a", "text_b").mapInArrow(similar, "a long, b long")


def _near_by_signature(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs within the signature distance."""
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (a, more_a), (b, more_b) = (signature_values(batch.column(c)) for c in ("x", "y"))
            apart = (a != b).sum(axis=1)
            in_all = apart + (more_a != more_b).sum(axis=1)
            yield batch.select(["a", "b"]).filter(pa.array((apart <= MOST_DIFFERENT) & (in_all <= MOST_DIFFERENT_IN_ALL)))

    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("signature").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("signature").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(near, "a long, b long"))


def _visits_in_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which documents (``id``) come near a larger component (``host``); rows come sorted by key and component size."""
    def visits(key: np.ndarray, component: np.ndarray, ids: np.ndarray, values: np.ndarray, more: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1], [True])))
        new = np.concatenate(([True], (key[1:] != key[:-1]) | (component[1:] != component[:-1]), [True]))
        after = np.flatnonzero(new)[np.cumsum(new[:-1])]  # where the next component begins
        found: set[tuple[int, int]] = set()
        for first, end in zip(edges[:-1], edges[1:]):
            for i in range(first, end):
                if after[i] == end:
                    break
                equal = values[after[i]:end] == values[i]
                apart = VALUES - equal.sum(axis=1)
                near = apart <= MOST_DIFFERENT
                near[near] = apart[near] + (more[after[i]:end][near] != more[i]).sum(axis=1) <= MOST_DIFFERENT_IN_ALL
                if near.any():
                    # Most near pairs meet in many lists; only the first of them reports the pair.
                    chunks = equal[near].reshape(-1, VALUES // CHUNK, CHUNK)
                    meets = (chunks.sum(axis=2, keepdims=True) - chunks == CHUNK - 1).reshape(-1, VALUES)
                    near[near] = meets.argmax(axis=1) == key[i] % VALUES
                    guest = int(ids[i])
                    found.update((host, guest) for host in np.unique(component[after[i]:end][near]).tolist())
        pairs = np.array(list(found), dtype=np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["host", "id"])

    held = [np.zeros(0, dtype=np.int64)] * 3 + [np.zeros((0, VALUES), np.uint16), np.zeros((0, FURTHER), np.uint8)]
    for batch in batches:
        new = [batch.column(c).to_numpy() for c in ("key", "component", "id")]
        new.extend(signature_values(batch.column("signature")))
        held = [np.concatenate(x) for x in zip(held, new)]
        cut = int(np.searchsorted(held[0], held[0][-1]))  # the last list may go on in the next batch
        if cut:
            yield visits(*(x[:cut] for x in held))
            held = [x[cut:] for x in held]
    if len(held[0]):
        yield visits(*held)


def _links_across(lists: DataFrame, sets: DataFrame, labels: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between documents that met in a list and are not in one component yet.

    A document is compared with a whole component in blocks of bounded size,
    so it is sent once for a block and not once for each member.
    """
    labels = labels.withColumnRenamed("node", "id")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    labelled = (lists.join(labels.join(sizes, "component"), "id", "left")
                .withColumns({"component": F.coalesce("component", "id"), "members": F.coalesce("members", F.lit(1))}))
    mixed = (labelled.groupBy("key").agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
             .where("_low < _high").select("key"))
    visits = (labelled.join(mixed, "key", "left_semi").join(sets.select("id", "signature"), "id")
              .repartition("key").sortWithinPartitions("key", "members", "component", "id")
              .select("key", "component", "id", "signature")
              .mapInArrow(_visits_in_lists, "host long, id long").distinct().checkpoint())

    hosts = visits.groupBy("host").agg(F.count(F.lit(1)).alias("guests"))
    alone = hosts.select(F.col("host").alias("id"), F.col("host").alias("component")).join(labels, "id", "left_anti")
    members = labels.select("id", "component").union(alone).join(hosts.withColumnRenamed("host", "component"), "component")
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    part = lambda n: F.pmod(F.xxhash64("id"), blocks(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    count = members.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    own = members.select("id", F.col("component").alias("host"), F.lit(False).alias("guest"), "guests").join(
        count.withColumnRenamed("component", "host"), "host")
    guests = visits.join(hosts, "host").join(count.withColumnRenamed("component", "host"), "host")
    cells = (own.select("host", "id", "guest", part(F.col("members")).alias("row"), every(F.col("guests")).alias("column"))
             .union(guests.select("host", "id", F.lit(True), every(F.col("members")).alias("row"), part(F.col("guests"))))
             .checkpoint())

    def linked(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("guest", "ascending"), ("id", "ascending")]).combine_chunks()
        ids, guest = table.column("id").to_numpy(), table.column("guest").to_numpy()
        n = int(np.searchsorted(guest, True))
        sets_, counts = [], []
        for piece in text_slices(iter(table.select(["text"]).to_batches())):
            hashes, bounds = distinct_shingles(piece.column("text"), size)
            sets_.append(hashes)
            counts.append(np.diff(bounds))
        hashes, counts = np.concatenate(sets_), np.concatenate(counts)
        bounds = np.concatenate(([0], np.cumsum(counts)))
        owner = np.repeat(np.arange(n), counts[:n])
        order = np.argsort(hashes[:bounds[n]], kind="stable")
        index, owner = hashes[:bounds[n]][order], owner[order]
        a, b = [], []
        for i in range(n, len(ids)):
            own = hashes[bounds[i]:bounds[i + 1]]
            first, last = np.searchsorted(index, own, "left"), np.searchsorted(index, own, "right")
            lengths = last - first
            at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(first, lengths)
            common = np.bincount(owner[at], minlength=n)
            hit = np.flatnonzero((common > 0) & (100 * common >= percent * (counts[:n] + counts[i] - common)))
            if len(hit):  # the host is one component already, so one link says all
                a.append(ids[hit[0]])
                b.append(ids[i])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    texts = among(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), cells.select("id").distinct(), "id")
    return (cells.join(texts, "id").select("host", "row", "column", "guest", "id", "text")
            .groupBy("host", "row", "column").applyInArrow(linked, "a long, b long"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents over the whole table.

    Two documents are linked if their sets of ``size``-word shingles have at
    least ``percent`` per cent in common (shared over all distinct ones);
    words are separated by white space, A-Z counts as a-z, and a text of fewer
    words is one shingle. Returns one row per row of ``docs``: ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest id reachable over links) and
    ``kept`` (the document is that smallest one).

    Texts that are null, empty or blank have no shingles and are linked with
    nothing. Rows that share an id count as one document. Rows without an id
    are never linked; they have a null component and are kept.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    described = shingle_sets(docs, size).checkpoint()
    usable = described.where("n_shingles > 0 and doc_id is not null")
    # Equal sets are one node of the graph, so copies cost one row each and no pairs.
    sets = (usable.groupBy("set_a", "set_b")
            .agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")).checkpoint())
    copies = (usable.join(sets.select("set_a", "set_b", "id"), ["set_a", "set_b"])
              .select(F.col("doc_id").alias("a"), F.col("id").alias("b")).where("a <> b"))

    lists = _chunk_lists(sets)
    heads = lists.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("_high")).where("a < _high")
    lists = lists.join(heads.select("key", "a"), "key").checkpoint()
    # First against the head of each list: that joins most groups without comparing all their pairs.
    stars = lists.where("a <> id").select("a", F.col("id").alias("b")).distinct()
    links = _confirmed(_near_by_signature(stars, sets).checkpoint(), docs, size, percent).checkpoint()
    labels = connected_components(links)
    # Then whatever is still apart, so no link between different groups is missed.
    more = _links_across(lists.select("key", "id"), sets, labels.checkpoint(), docs, size, percent)

    groups = connected_components(links.union(more).union(copies)).withColumnRenamed("node", "doc_id")
    found = described.select("doc_id", "n_shingles").join(groups, "doc_id", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
                        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, the smallest id, of each near-duplicate group; all columns kept.

    Rows that share an id are one document, of which the row with the
    smallest text stays. Rows without an id all stay.
    """
    dropped = near_duplicates(docs, size, percent).where(~F.col("kept")).select("doc_id").distinct()
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    left = among(docs, dropped.checkpoint(), "doc_id", "left_anti")
    if not repeated.head(1):
        return left.select(docs.columns)
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    once = among(left, repeated, "doc_id").withColumn("_first", first).where("_first = 1")
    return among(left, repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once.select(docs.columns))
