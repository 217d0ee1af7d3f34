"""Conversations put back into order: an optional system message, then user and assistant in turn.

Every message is reduced to one character for its role and faults, so a
conversation becomes a short signature, and many conversations share one.
The cheapest repair from a message on depends only on the signature's rest
and on what may come next. Signatures are therefore sorted from the end:
neighbours share their last messages, and each shared ending is one node of
an automaton, solved once for every state of the grammar.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enerlake.session import ensure_checkpoint_dir

#: States of the grammar ``(s?(ua)+)?``: nothing yet, after s, after u, after a; and what each role leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
COMPLETE = (START, ASSISTANT)
#: The role that an inserted or changed message gets in each state.
WANTED = ("user", "user", "assistant", "user")
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
KEPT_TRUNCATED = 3
#: A message that has to go; others are known by their role's initial, upper case if the text is cut off.
GONE = "-"
LEGAL = {"su", "ua", "au"}
#: Up to this many bytes of signatures and repairs are sent to every executor; more are joined by shuffle.
BROADCAST_BYTES = 64_000_000

Node = list[tuple[float, str]]


def _settled(node: Node) -> Node:
    """Adds insertions, which stay at the same message; of equal costs the first letter in ASCII order counts."""
    for _ in WANTED:
        node = [min(best, (node[FOLLOWS[state][WANTED[state][0]]][0] + COSTS["I"], "I")) for state, best in enumerate(node)]
    return node


def last_node() -> Node:
    """Cost and first edit for each state when no message is left."""
    return _settled([(0, "") if state in COMPLETE else (float("inf"), "") for state in range(4)])


def node_before(sign: str, after: Node) -> Node:
    """Cost-to-go and best first edit for each state, from a message on of which the rest is solved."""
    def best(state: int) -> tuple[float, str]:
        edits = [(after[state][0] + COSTS["D"], "D")]
        if sign != GONE:
            extra = KEPT_TRUNCATED * sign.isupper()
            edits.append((after[FOLLOWS[state][WANTED[state][0]]][0] + COSTS["R"] + extra, "R"))
            if sign.lower() in FOLLOWS[state]:
                edits.append((after[FOLLOWS[state][sign.lower()]][0] + COSTS["K"] + extra, "K"))
        return min(edits)

    return _settled([best(state) for state in range(4)])


def edits_along(signature: str, nodes: list[Node]) -> str:
    """The best edits of a whole signature; ``nodes`` begins with that of its end."""
    state, at, edits = START, 0, []
    while edit := nodes[len(signature) - at][state][1]:
        edits.append(edit)
        if edit != "D":
            role = signature[at].lower() if edit == "K" else WANTED[state][0]
            state = FOLLOWS[state][role]
        at += edit != "I"
    return "".join(edits)


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signatures come sorted by their reverse, so the endings shared with the one before are on the stack already."""
    nodes, before = [last_node()], ""
    for batch in batches:
        costs, audits = [], []
        for signature in batch.column("signature").to_pylist():
            backwards = signature[::-1]
            same = next((i for i, (x, y) in enumerate(zip(backwards, before)) if x != y), min(len(backwards), len(before)))
            del nodes[same + 1:]
            for sign in backwards[same:]:
                nodes.append(node_before(sign, nodes[-1]))
            before = backwards
            costs.append(int(nodes[-1][START][0]))
            audits.append(edits_along(signature, nodes))
        yield pa.RecordBatch.from_arrays([batch.column("signature"), pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
                                         names=["signature", "cost", "audit"])


def cheapest_repairs(signatures: DataFrame) -> DataFrame:
    """``cost`` and ``audit`` of every different ``signature``."""
    return (signatures.select("signature").distinct().repartitionByRange(F.reverse("signature"))
            .sortWithinPartitions(F.reverse("signature")).mapInArrow(_solved, "signature string, cost long, audit string"))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, dict]]:
    """Rows with the number of their conversation, which goes on over batches."""
    number, last = -1, object()
    for batch in batches:
        for row in batch.to_pylist():
            if row["conv_id"] != last:
                number, last = number + 1, row["conv_id"]
            yield number, row


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation: counts of faults, and the signature. Of each message only a hash is remembered."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "signature"]
    held: dict | None = None

    def finished(c: dict) -> dict:
        turns = c["turns"]
        gaps = c["last_turn"] - c["first_turn"] + 1 - turns if turns else 0
        return {**{n: c[n] for n in names if n in c}, "gaps": gaps, "signature": "".join(c["signs"])}

    rows, at = [], -1
    kinds = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in names[1:-1]), ("signature", pa.string())])
    for number, row in _conversations(batches):
        if number != at:
            if held:
                rows.append(finished(held))
            if len(rows) >= 10_000:
                yield pa.RecordBatch.from_pylist(rows, kinds)
                rows = []
            at = number
            held = {"conv_id": row["conv_id"], "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "signs": [], "seen": set(),
                    "turns": 0, "first_turn": None, "last_turn": None, "initial": None}
        initial = (row["role"] or " ")[0]
        if held["initial"] is not None and held["initial"] + initial not in LEGAL:
            held["illegal"] += 1
        held["initial"] = initial
        if row["turn"] is not None and row["turn"] != held["last_turn"]:
            held["turns"] += 1
            held["first_turn"] = row["turn"] if held["first_turn"] is None else held["first_turn"]
            held["last_turn"] = row["turn"]
        message = blake2b(f"{row['role']}\0{row['text_name']}".encode(), digest_size=16).digest()
        fault = "blank" if row["end"] == "" else "duplicate" if message in held["seen"] else \
            "truncated" if row["end"] not in ".!?" else None
        held["seen"].add(message)
        if fault:
            held[fault] += 1
        sign = initial if initial in "sua" else "x"
        held["signs"].append(GONE if fault in ("blank", "duplicate") else sign.upper() if fault else sign)
    if held:
        rows.append(finished(held))
    if rows:
        yield pa.RecordBatch.from_pylist(rows, kinds)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies each conversation's edits, which come as its first row, to the messages after it."""
    kinds = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    rows: list[dict] = []
    size, state, position, at, edits, conv = 0, START, 0, 0, "", None

    def add(role: str, text: str) -> None:
        nonlocal state, position, size
        rows.append({"conv_id": conv, "position": position, "role": role, "text": text})
        state, position, size = FOLLOWS[state][role[0]], position + 1, size + len(text)

    def inserted() -> None:
        nonlocal at
        while at < len(edits) and edits[at] == "I":
            add(WANTED[state], "")
            at += 1

    for _, row in _conversations(batches):
        if row["audit"] is not None:
            state, position, at, edits, conv = START, 0, 0, row["audit"], row["conv_id"]
        else:
            if edits[at] != "D":
                add(row["role"] if edits[at] == "K" else WANTED[state], row["text"])
            at += 1
        inserted()
        if size > 1 << 23 or len(rows) > 10_000:
            yield pa.RecordBatch.from_pylist(rows, kinds)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, kinds)


def check_conversations(messages: DataFrame) -> DataFrame:
    """Faults of every conversation of ``messages`` (``conv_id``, ``turn``, ``role``, ``text``) and its cheapest repair.

    Messages count in the order of ``turn`` (nulls first), role and text. One
    with no character but white space is ``blank``, one with the role and text
    of an earlier one ``duplicate``, one that does not end in ``.``, ``!`` or
    ``?`` ``truncated``; only the first of these counts. ``illegal`` counts
    neighbours whose roles don't follow each other, ``gaps`` the missing turn numbers.

    ``audit`` has one letter for each edit: K keeps a message, R gives it the
    role wanted at its place, D deletes it, I inserts an empty one. Blank and
    duplicate messages are always deleted. ``cost`` is the least possible sum;
    of equally cheap repairs the first one in ASCII order is taken. Null roles
    and texts count as one blank, rows without ``conv_id`` as one conversation.
    An empty table gives an empty result.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    text = F.coalesce("text", F.lit(" "))
    last = F.right(F.rtrim("text", F.lit(" \t\n\u000b\f\r")), F.lit(1))
    known = messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
                            text.alias("text"))
    ordered = known.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    found = ordered.select("conv_id", "turn", "role", F.md5("text").alias("text_name"), last.alias("end")).mapInArrow(
        _signatures, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, signature string").checkpoint()
    repairs = cheapest_repairs(found).withColumnRenamed("signature", "_signature").checkpoint()
    size = repairs.agg(F.sum(F.length("_signature") + F.length("audit") + 100)).first()[0] or 0
    return (found.join(F.broadcast(repairs) if size <= BROADCAST_BYTES else repairs, F.col("signature") == F.col("_signature"))
            .drop("signature", "_signature"))


def repair_conversations(messages: DataFrame, checked: DataFrame) -> DataFrame:
    """The messages after the repairs of ``checked``: ``conv_id``, ``position`` (from 0), ``role`` and ``text``.

    Each partition holds whole conversations in order.
    """
    text = F.coalesce("text", F.lit(" "))
    rows = (messages.select(F.col("conv_id").cast("long"), F.lit(None).cast("string").alias("audit"), F.col("turn").cast("long"),
                            F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))
            .union(checked.select("conv_id", "audit", F.lit(None), F.lit(None), F.lit(None))))
    return (rows.repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text")
            .mapInArrow(_repaired, "conv_id long, position long, role string, text string"))
