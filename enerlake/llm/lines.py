"""Repeated and slightly varied lines, kept once per corpus.

Lines are normalised to their words. Two lines that turn into each other by
changing few words share most of them, so they also share one of the few
rarest words of each: a join on those finds every such pair. Edit similarity
confirms the pairs, and of each group of connected lines one occurrence stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enerlake.llm.expressions import other_side, same_document, text_key
from enerlake.llm.graph import connected_components
from enerlake.llm.rows import BROADCAST_IDS, among
from enerlake.llm.texts import (ALPHANUMERIC, byte_table, mix64, packed, prefix_hash, running_hash, span_hash, text_slices,
                                words)
from enerlake.session import ensure_checkpoint_dir

#: Words are counted in so many buckets, in parts of which each is summed in one task.
BUCKETS, PARTS = 1 << 20, 64
#: Search keys are moved in ranges that agree in so many leading bits.
RANGE_BITS = 10
#: Lines of so many words are told apart by more bits.
LONG = 100

_MEMBER, _CODES = byte_table(ALPHANUMERIC)
_ASCII_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_BEYOND_ASCII = np.arange(256) >= 128
#: The first byte of every character.
_LEADING = np.arange(256) & 0xC0 != 0x80


def line_offsets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n + 1 offsets of all lines of the texts, and the offsets of the texts into the lines."""
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.sort(np.concatenate((offsets[:-1], breaks)), kind="stable")
    # A text that ends in a line break has an empty last line at the next text's offset.
    counts = np.diff(np.searchsorted(breaks, offsets, side="right")) + 1
    return np.concatenate((starts, offsets[-1:])), np.concatenate(([0], np.cumsum(counts)))


def line_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``words``, with every character of scripts that put no blanks between words as a word of its own.

    These are Chinese characters, kana, Thai, Lao, Burmese and Khmer.
    """
    first = np.flatnonzero(data >= 0xE0)
    if not len(first):
        return words(data, offsets, _MEMBER)
    lead, second = data[first], data[first + 1]
    three = ((lead >= 0xE3) & (lead <= 0xE9) | (lead == 0xE0) & (second >= 0xB8) & (second <= 0xBB)
             | (lead == 0xE1) & ((second <= 0x82) | (second == 0x9E) | (second == 0x9F)) | (lead == 0xEF) & (second == 0xA4))
    four = (lead == 0xF0) & (second >= 0xA0) & (second <= 0xB3)
    alone = np.concatenate((first[three], first[three] + 3, first[four], first[four] + 4))
    starts, ends, _ = words(data, np.concatenate((offsets, alone)), _MEMBER)
    return starts, ends, np.searchsorted(starts, offsets)


def bytes_within(wanted: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many bytes of each range are ``wanted`` (a table of all byte values); only the ranges are read."""
    sizes = ends - starts
    last = np.cumsum(sizes)
    first = last - sizes
    at = np.arange(last[-1] if len(last) else 0) + np.repeat(starts - first, sizes)
    total = np.concatenate(([0], np.cumsum(wanted[data[at]])))
    return total[last] - total[first]


def with_letters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which ranges hold a letter of any script."""
    found = bytes_within(_ASCII_LETTER, data, starts, ends) > 0
    for i in np.flatnonzero(~found & (bytes_within(_BEYOND_ASCII, data, starts, ends) > 0)):
        found[i] = any(map(str.isalpha, data[starts[i]:ends[i]].tobytes().decode()))
    return found


def allowed_edits(n_words: np.ndarray, similarity: float) -> np.ndarray:
    """How many words may differ between two lines of which the longer one has ``n_words``."""
    return np.floor(n_words * (1 - similarity) + 1e-9).astype(np.int64)


def word_levels(docs: DataFrame) -> np.ndarray:
    """How common the words of each hash bucket are, from 0 to 255 on a logarithmic scale."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for part in text_slices(batches):
            data, offsets = packed(part.column("text"))
            starts, ends, _ = line_words(data, offsets)
            hashes = span_hash(prefix_hash(data, _CODES), starts, ends)
            total += np.bincount((hashes % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        while total.any():  # small numbers take less room; what is beyond them follows in further rows
            rows = np.minimum(total, 65535)
            total -= rows
            rows = rows.astype(np.uint16).reshape(PARTS, -1)
            used = np.flatnonzero(rows.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array([rows[i].tobytes() for i in used])],
                                             names=["part", "counts"])

    def summed(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS // PARTS)
        for batch in batches:
            for row in batch.column("counts").to_pylist():
                total += np.frombuffer(row, np.uint16)
        level = np.minimum(8 * np.log2(1 + total), 255).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([level.tobytes()])], names=["part", "levels"])

    levels = np.zeros((PARTS, BUCKETS // PARTS), dtype=np.uint8)
    for row in (docs.select("text").mapInArrow(counted, "part int, counts binary")
                .groupBy("part").applyInArrow(summed, "part int, levels binary").collect()):
        levels[row["part"]] = np.frombuffer(row["levels"], np.uint8)
    return levels.reshape(-1)


def rarest_words(hashes: np.ndarray, counts: np.ndarray, wanted: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the ``wanted`` number of rarest words of each line, and the n + 1 offsets of the lines into them.

    All lines rank words alike, and a repeated word counts once for each
    occurrence. Lines that differ in no more words than allowed have a key in common.
    """
    line = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    level = levels[hashes % np.uint64(BUCKETS)].astype(np.uint64)
    ranked = np.sort(line << np.uint64(36) | level << np.uint64(28) | hashes >> np.uint64(36))
    at = np.arange(len(ranked))
    new = np.concatenate(([True], ranked[1:] != ranked[:-1])) if len(ranked) else np.zeros(0, dtype=bool)
    occurrence = at - np.maximum.accumulate(np.where(new, at, 0))
    taken = at - np.repeat(np.cumsum(counts) - counts, counts) < np.repeat(wanted, counts)
    keys = (ranked[taken] & np.uint64((1 << 36) - 1)) << np.uint64(12) | (occurrence[taken] & 4095).astype(np.uint64)
    return (mix64(keys) >> np.uint64(32)).astype(np.uint32).view(np.int32), np.concatenate(([0], np.cumsum(wanted)))


def word_parities(hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """Bits for each line that tell whether an odd number of its words fall on them; one changed word turns two at most.

    Long lines have 256 bits, others 128, onto which the 256 can be folded.
    """
    bit, place = np.uint64(1) << (hashes >> np.uint64(20) & np.uint64(63)), hashes >> np.uint64(26) & np.uint64(3)
    wide = np.stack([np.bitwise_xor.reduceat(np.where(place == i, bit, np.uint64(0)), starts) for i in range(4)], axis=1)
    narrow = np.bitwise_xor.reduce(wide.reshape(-1, 2, 2), axis=1)
    return [(w if n >= LONG else x).tobytes() for n, w, x in zip(counts.tolist(), wide, narrow)]


def parity_bits(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 128 bits of all lines and the 256 bits of the long ones (others: 0), one row each."""
    data, offsets = packed(column)
    flat, first = np.ascontiguousarray(data).view(np.uint64), offsets[:-1] // 8
    wide = np.zeros((len(first), 4), dtype=np.uint64)
    long = np.diff(offsets) == 32
    wide[long] = flat[first[long, None] + np.arange(4)]
    narrow = np.bitwise_xor.reduce(wide.reshape(-1, 2, 2), axis=1)
    narrow[~long] = flat[first[~long, None] + np.arange(2)]
    return narrow, wide


def keys_by_range(lines: pa.RecordBatch) -> pa.RecordBatch:
    """The search keys of ``lines``, each with the facts of its line, packed into one row for each range of keys (``key``).

    A row for every key would take more room, and many more rows would have to be sorted.
    """
    _, once = np.unique(lines.column("line_id").to_numpy(), return_index=True)
    lines = lines.take(pa.array(once))
    lists = lines.column("keys")
    keys = lists.flatten().to_numpy()
    ranges = (keys.view(np.uint32) >> np.uint32(32 - RANGE_BITS)).astype(np.uint16)
    order = np.argsort(ranges, kind="stable")
    used, first = np.unique(ranges[order], return_index=True)
    bounds = np.append(first, len(order))
    owners = np.repeat(np.arange(lines.num_rows), np.diff(lists.offsets.to_numpy()))[order]
    odd, odd_offsets = packed(lines.column("odd").take(pa.array(owners)))

    def cut(data: np.ndarray, at: np.ndarray) -> pa.Array:
        return pa.array([data[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())

    return pa.RecordBatch.from_arrays(
        [pa.array(used.astype(np.int32)), cut(keys[order], bounds), cut(lines.column("n_words").to_numpy()[owners], bounds),
         cut(odd, odd_offsets[bounds]), cut(lines.column("line_id").to_numpy()[owners], bounds)],
        names=["key", "keys", "n_words", "odd", "line_id"])


def unpacked_keys(rows: pa.Table) -> pa.Table:
    """One row for each ``key`` and line of the packed ``rows``, sorted by key, number of words and line."""
    def joined(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)

    key, n_words, line = joined("keys", np.int32), joined("n_words", np.int32), joined("line_id", np.int64)
    offsets = np.concatenate(([0], np.cumsum(np.where(n_words >= LONG, 32, 16)))).astype(np.int32)
    odd = pa.Array.from_buffers(pa.binary(), len(key), [None, pa.py_buffer(offsets), pa.py_buffer(joined("odd", np.uint8))])
    order = np.lexsort((line, n_words, key))
    # Slices of text that have a line in common bring the same keys.
    new = np.ones(len(key), dtype=bool)
    new[1:] = (np.diff(key[order]) != 0) | (np.diff(line[order]) != 0)
    order = order[new]
    return pa.table({"key": key[order], "n_words": n_words[order], "odd": odd.take(pa.array(order)), "line_id": line[order]})


def line_table(docs: DataFrame, min_chars: int, similarity: float, levels: np.ndarray | None = None) -> DataFrame:
    """All lines to keep once: ``line`` (from 0) and ``line_id`` (hash of its words).

    With ``levels`` it has what similar lines are found by instead, packed by
    ``keys_by_range``. That takes much more room than the places, so it is not stored with them.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            data, offsets = packed(part.column("text"))
            lines, doc_lines = line_offsets(data, offsets)
            starts, ends, bounds = line_words(data, lines)
            counts = np.diff(bounds)
            # A line that may not lose a word can still be one that gained none: the longer line decides.
            wanted_keys = np.where(allowed_edits(counts + 1, similarity) > 0, allowed_edits(counts, similarity) + 1, 0)
            full = np.flatnonzero(counts)
            first, last = starts[bounds[full]], ends[bounds[full + 1] - 1]
            unsure = np.flatnonzero(last - first < 4 * min_chars)  # a character has up to four bytes
            wanted_keys[full[unsure[bytes_within(_LEADING, data, first[unsure], last[unsure]) < min_chars]]] = 0
            wanted = counts > 0
            plain = np.flatnonzero(wanted & (wanted_keys == 0))
            wanted[plain] = with_letters(data, lines[plain], lines[plain + 1])
            used = np.flatnonzero(wanted)
            if not len(used):
                continue
            hashes = span_hash(prefix_hash(data, _CODES), starts, ends)
            names = span_hash(running_hash(hashes), bounds[used], bounds[used + 1])
            if levels is None:
                doc = np.searchsorted(doc_lines, used, side="right") - 1
                owners = part.select(["doc_id", "text_key"]).take(pa.array(doc))
                yield pa.RecordBatch.from_arrays(
                    [*owners.columns, pa.array((used - doc_lines[doc]).astype(np.int32)), pa.array(names.view(np.int64))],
                    names=["doc_id", "text_key", "line", "line_id"])
                continue
            hashes, counts = hashes[np.repeat(wanted, counts)], counts[used]
            keys, key_bounds = rarest_words(hashes, counts, wanted_keys[used], levels)
            yield keys_by_range(pa.RecordBatch.from_arrays(
                [pa.array(names.view(np.int64)), pa.array(counts.astype(np.int32)),
                 pa.array(word_parities(hashes, np.cumsum(counts) - counts, counts), pa.binary()),
                 pa.ListArray.from_arrays(pa.array(key_bounds.astype(np.int32)), pa.array(keys))],
                names=["line_id", "n_words", "odd", "keys"]).filter(pa.array(wanted_keys[used] > 0)))

    return (docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
            .mapInArrow(listed, "doc_id long, text_key long, line int, line_id long" if levels is None else
                        "key int, keys binary, n_words binary, odd binary, line_id binary"))


def _in_runs(of_runs: Callable[[pa.Table], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Applies ``of_runs`` to tables that hold all rows of a ``key``; rows come sorted by it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column("key").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            if held and (cut or held[-1].column("key")[-1].as_py() != keys[0]):
                yield of_runs(pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks())
                held = []
            elif cut:
                yield of_runs(pa.Table.from_batches([batch.slice(0, cut)]))
            held.append(batch.slice(cut))
        if held:
            yield of_runs(pa.Table.from_batches(held).combine_chunks())
    return run


def _possible_pairs(rows: pa.Table, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs with the same key that can be similar by length and parities, nearest rows first.

    Rows are sorted by key and number of words.
    """
    key, n_words = rows.column("key").to_numpy(), rows.column("n_words").to_numpy().astype(np.int64)
    narrow, wide = parity_bits(rows.column("odd").combine_chunks())
    edits = allowed_edits(n_words, similarity)
    at, step = np.arange(len(key)), 1
    while len(at := at[at + step < len(key)]):
        other = at + step
        spare = edits[other] - (n_words[other] - n_words[at])
        more = (key[at] == key[other]) & (spare >= 0)
        at, turns = at[more], (spare + edits[other])[more]
        near = np.bitwise_count(narrow[at] ^ narrow[at + step]).sum(axis=1) <= turns
        a, turns = at[near], turns[near]
        near = (n_words[a] < LONG) | (np.bitwise_count(wide[a] ^ wide[a + step]).sum(axis=1) <= turns)
        yield a[near], a[near] + step
        step += 1


def _spelled_by_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line with every word replaced by one character, so that edits of the result are edits of words."""
    for part in text_slices(batches):
        data, offsets = packed(part.column("text"))
        starts, ends, bounds = line_words(data, offsets)
        codes = span_hash(prefix_hash(data, _CODES), starts, ends) % np.uint64(0xF0000) + np.uint64(0x10000)
        text = codes.astype("<u4").tobytes().decode("utf-32-le")
        spelled = [text[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([part.column("line_id"), pa.array(spelled, pa.string())], names=["line_id", "words"])


def similar_lines(docs: DataFrame, homes: DataFrame, min_chars: int, similarity: float) -> DataFrame:
    """The ``group`` of each ``line_id`` that is connected to others of high enough edit similarity.

    ``homes`` has one place (``doc_id``, ``text_key``, ``line``) per distinct
    line. Each line is first compared with one neighbour per key, then twice
    with one of another group. That joins most groups, so few lines are left
    that have to be compared with all others near them.
    """
    facts = ["key", "n_words", "odd", "line_id"]

    def neighbours(packed_rows: pa.Table) -> pa.RecordBatch:
        rows = unpacked_keys(packed_rows)
        near = np.full(rows.num_rows, -1)
        for a, b in _possible_pairs(rows, similarity):
            near[b] = np.where(near[b] < 0, a, near[b])
            near[a] = np.where(near[a] < 0, b, near[a])
        met = np.flatnonzero(near >= 0)
        found = rows.take(pa.array(met)).append_column("near", rows.column("line_id").take(pa.array(near[met])))
        return pa.RecordBatch.from_arrays([c.combine_chunks() for c in found.columns], names=found.column_names)

    def across(one_each: bool) -> Callable[[pa.Table], pa.RecordBatch]:
        """Possible pairs of lines in different groups; with ``one_each`` only the first one of every line."""
        def found(rows: pa.Table) -> pa.RecordBatch:
            line, group = rows.column("line_id").to_numpy(), rows.column("group").to_numpy()
            met, held = np.zeros(len(line), dtype=bool), [np.zeros((2, 0), dtype=np.int64)]
            for a, b in _possible_pairs(rows, similarity):
                wanted = group[a] != group[b]
                if one_each:
                    wanted &= ~(met[a] & met[b])
                a, b = a[wanted], b[wanted]
                met[a] = met[b] = True
                held.append(np.sort((line[a], line[b]), axis=0))
            a, b = np.concatenate(held, axis=1)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
        return found

    lists = (line_table(docs, min_chars, similarity, word_levels(docs))
             .repartition("key").sortWithinPartitions("key")
             .mapInArrow(_in_runs(neighbours), "key int, n_words int, odd binary, line_id long, near long").checkpoint())
    needed = other_side(among(homes.select("line_id", "doc_id", "text_key", "line"), lists.select("line_id").distinct(),
                              "line_id")).checkpoint()
    texts = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
    few = needed.count() <= BROADCAST_IDS
    lines = (texts.join(F.broadcast(needed) if few else needed, same_document())
             .select("line_id", F.get(F.split("text", "\n"), F.col("line")).alias("text"))
             .mapInArrow(_spelled_by_words, "line_id long, words string").dropDuplicates(["line_id"]).checkpoint())

    def confirmed(pairs: DataFrame) -> DataFrame:
        longest = F.greatest(F.length("words_a"), F.length("words_b"))
        allowed = F.floor(longest * (1 - similarity) + 1e-9).cast("int")
        # Beyond the allowed number of edits the distance is not worked out and is -1.
        return (pairs.join(lines.select(F.col("line_id").alias("a"), F.col("words").alias("words_a")), "a")
                .join(lines.select(F.col("line_id").alias("b"), F.col("words").alias("words_b")), "b")
                .withColumn("_most", allowed)
                .where(F.expr("levenshtein(words_a, words_b, _most)") >= 0).select("a", "b"))

    first = lists.select(F.least("line_id", "near").alias("a"), F.greatest("line_id", "near").alias("b")).where("a < b").distinct()
    tested = first.checkpoint()
    groups = connected_components(confirmed(tested)).select(F.col("node").alias("line_id"), F.col("component").alias("group")).checkpoint()
    for one_each in (True, True, False):
        pairs = (lists.drop("near").join(groups, "line_id", "left").withColumn("group", F.coalesce("group", "line_id"))
                 .repartition("key").sortWithinPartitions("key", "n_words", "line_id").select(*facts, "group")
                 .mapInArrow(_in_runs(across(one_each)), "a long, b long")
                 .distinct().join(tested, ["a", "b"], "left_anti").checkpoint())
        groups = _joined(groups, confirmed(pairs)).checkpoint()
        tested = tested.union(pairs)
    return groups


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``line_id``, ``group``) after joining those that ``links`` connect; lines without a group stand for themselves."""
    def side(name: str) -> DataFrame:
        return groups.select(F.col("line_id").alias(name), F.col("group").alias(f"{name}_group"))

    between = (links.join(side("a"), "a", "left").join(side("b"), "b", "left")
               .select(F.coalesce("a_group", "a").alias("a"), F.coalesce("b_group", "b").alias("b")))
    merged = connected_components(between).checkpoint()
    grown = (groups.join(merged.withColumnRenamed("node", "group"), "group", "left")
             .select("line_id", F.coalesce("component", "group").alias("group")))
    new = merged.select(F.col("node").alias("line_id"), F.col("component").alias("group")).join(groups, "line_id", "left_anti")
    return grown.union(new)


def remove_repeated_lines(docs: DataFrame, similarity: float = 0.8, min_chars: int = 9) -> DataFrame:
    """``docs`` with every repeated or slightly varied line kept only once in the whole corpus.

    Lines end at line breaks and are compared by their words (runs of letters,
    digits and non-ASCII characters, A-Z as a-z; in scripts without blanks
    between words each character counts as one). Lines that are equal in them
    belong together; so do lines that turn into each other by changing, adding
    or dropping at most a fifth of the words (1 - ``similarity``) of the longer
    one, and lines connected over others. Of each group
    the occurrence with the smallest ``doc_id`` and line number stays as it
    is; the others are taken out with their line break. Lines of fewer than
    ``min_chars`` characters from the first word to the last are only compared
    for equality, and such lines without a letter, such as brackets and page
    numbers, always stay.

    Adds ``n_lines`` and ``n_removed``; input columns of these names are
    replaced. Null texts stay null with 0 lines. Rows with the same id and the
    same text count as one document and keep the same lines.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    places = line_table(docs, min_chars, similarity).checkpoint()
    homes = (places.groupBy("line_id").agg(F.min(F.struct("doc_id", "text_key", "line")).alias("home"))
             .select("line_id", "home.*").checkpoint())
    groups = similar_lines(docs, homes, min_chars, similarity)
    stays = (homes.join(groups, "line_id", "left").groupBy(F.coalesce("group", "line_id"))
             .agg(F.min(F.struct("doc_id", "text_key", "line")).alias("home")).select("home.*"))
    stays = other_side(stays).withColumnRenamed("line", "_line")
    removed = (places.join(stays, same_document() & (F.col("line") == F.col("_line")), "left_anti")
               .groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("_removed")))
    columns = [c for c in docs.columns if c.lower() not in ("n_lines", "n_removed")]
    split = F.split("text", "\n")
    left = F.array_join(F.filter(split, lambda _, i: ~F.array_contains("_removed", i)), "\n")
    return (docs.select(*[F.col(f"`{c}`") for c in columns])
            .join(other_side(removed), same_document(text_key()), "left")
            .withColumn("n_lines", F.coalesce(F.size(split), F.lit(0)))
            .withColumn("n_removed", F.coalesce(F.size("_removed"), F.lit(0)))
            .withColumn("text", F.when(F.col("n_removed") > 0, left).otherwise(F.col("text")))
            .select(*[F.col(f"`{c}`") for c in columns], "n_lines", "n_removed"))
