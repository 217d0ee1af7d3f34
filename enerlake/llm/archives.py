"""Web archives: legacy ARC files converted to WARC, and WARC files read back.

An ARC file begins with a version block that says how many fields the header
line of each record has. The last of them is the length in bytes of what
follows, so records are found by length and never by searching. The converter
turns every ARC file into one WARC file with record ids made from the file's
name and the record's place, so a repeated task writes the same file again.
Captures with equal payloads are stored once; the others refer to that one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import posixpath
import uuid
from collections.abc import Iterator
from typing import Any, BinaryIO

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields of a record's header line by ARC version.
ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
IDS = uuid.UUID("5b0f2f0e-3f43-4d0e-8a1b-6f1f1a3d9c57")

CAPTURES = ("file string, record_id string, type string, url string, date string, http_headers map<string,string>, "
            "digest string, payload_bytes long")
RECORDS = CAPTURES + ", refers_to string, payload binary"


def filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)


def open_archive(path: str) -> BinaryIO:
    """An archive file as a stream of its uncompressed bytes."""
    source, inner = filesystem(path)
    stream = io.BufferedReader(source.open_input_stream(inner, compression=None), 1 << 20)
    return gzip.GzipFile(fileobj=stream) if path.endswith(".gz") else stream


def write_whole(path: str, pieces: Iterator[bytes]) -> None:
    """Write a file under a name of its own, then move it into place, so that readers never see half of it."""
    target, inner = filesystem(path)
    folder, name = posixpath.split(inner)
    target.create_dir(folder)
    unfinished = posixpath.join(folder, f"_{uuid.uuid4().hex}-{name}")
    with target.open_output_stream(unfinished, compression=None) as out:
        for piece in pieces:
            out.write(gzip.compress(piece, 1, mtime=0) if name.endswith(".gz") else piece)
    target.move(unfinished, inner)


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _exactly(stream: BinaryIO, length: int, where: str) -> bytes:
    data = stream.read(length)
    if len(data) != length:
        raise ValueError(f"{where}: {length} bytes are declared, {len(data)} are there")
    return data


def read_arc(stream: BinaryIO, name: str) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Number, header fields and content of every record of an ARC file, the version block first."""
    fields, number = ARC_FIELDS[1], 0
    while line := stream.readline():
        if not line.strip():
            continue
        # Only the URL may hold blanks, so the other fields are counted from the end.
        parts = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)
        if len(parts) != len(fields) or not parts[-1].isdigit():
            raise ValueError(f"{name}: record {number} has no header line of {len(fields)} fields")
        header = dict(zip(fields, parts))
        content = _exactly(stream, int(parts[-1]), f"{name}: record {number}")
        if header["url"].startswith("filedesc:"):
            fields = ARC_FIELDS[int(content.split(None, 1)[0])]
        yield number, header, content
        number += 1


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """The head of an HTTP response with its blank line, and the payload; no head if there is none."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    ends = [at + len(end) for end in (b"\r\n\r\n", b"\n\n") if (at := content.find(end)) >= 0]
    end = min(ends, default=len(content))
    return content[:end], content[end:]


def header_fields(head: bytes) -> dict[str, str]:
    """Names in lower case and values of the lines after the first."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").splitlines()[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in lines if colon}


def warc_date(date: str) -> str:
    """``yyyyMMddHHmmss`` as an ISO instant; what is missing at the end is filled up."""
    d = date + "00000101000000"[len(date):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def described(name: str, number: int, header: dict[str, str], content: bytes) -> dict[str, Any]:
    """What an ARC record becomes in WARC: id, type, instant, digest and the parts of its content."""
    head, payload = split_http(content)
    kind = "warcinfo" if header["url"].startswith("filedesc:") else "response" if head else "resource"
    return {"record_id": f"<urn:uuid:{uuid.uuid5(IDS, f'{name}#{number}')}>", "type": kind, "url": header["url"],
            "date": warc_date(header["date"]), "head": head, "payload": payload, "digest": base32_sha1(payload),
            "ip": header["ip"], "content_type": header["content_type"]}


def warc_record(record: dict[str, Any], same: dict[str, str] | None) -> bytes:
    """A WARC record; with ``same``, the capture that has the payload, only a reference to that."""
    kind, block = record["type"], record["head"] + record["payload"]
    fields = {"WARC-Type": kind, "WARC-Record-ID": record["record_id"], "WARC-Date": record["date"]}
    if kind == "warcinfo":
        block = f"software: converted from ARC\r\nisPartOf: {record['url'].removeprefix('filedesc://')}\r\n".encode()
        fields["Content-Type"] = "application/warc-fields"
    else:
        fields |= {"WARC-Target-URI": record["url"], "WARC-Payload-Digest": f"sha1:{record['digest']}",
                   "Content-Type": "application/http; msgtype=response" if record["head"] else record["content_type"]}
        if record["ip"] not in ("", "-", "0.0.0.0"):
            fields["WARC-IP-Address"] = record["ip"]
    if same:
        block = record["head"]
        fields |= {"WARC-Type": "revisit", "WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": same["record_id"],
                   "WARC-Refers-To-Target-URI": same["url"], "WARC-Refers-To-Date": same["date"]}
    fields |= {"WARC-Block-Digest": f"sha1:{base32_sha1(block)}", "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def read_warc(stream: BinaryIO, name: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of a WARC file."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name}: a record starts with {line[:40]!r}")
        head = [line]
        while (line := stream.readline()).strip():
            head.append(line)
        fields = header_fields(b"".join(head))
        yield fields, _exactly(stream, int(fields["content-length"]), f"{name}: {fields.get('warc-record-id')}")


def _paths(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    # Only names and lengths are read here; the lengths decide how many files a task gets.
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path")


def _batches(rows: Iterator[dict[str, Any]], schema: pa.Schema, limit: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size, so that no archive is held whole."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 500 + len(row.get("payload") or b"")
        if size > limit:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _arrow(columns: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "map<string,string>": pa.map_(pa.string(), pa.string())}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))])


def arc_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the ARC files (``*.arc``, ``*.arc.gz``) of a folder but its version blocks, without the payloads."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        for path in (p for b in batches for p in b.column("path").to_pylist()):
            name = posixpath.basename(path)
            with open_archive(path) as stream:
                for number, header, content in read_arc(stream, name):
                    found = described(name, number, header, content)
                    if found["type"] != "warcinfo":
                        yield {"file": path, "payload_bytes": len(found.pop("payload")),
                               "http_headers": list(header_fields(found["head"]).items()), **found}

    return _paths(spark, folder, "*.{arc,arc.gz}").mapInArrow(lambda b: _batches(rows(b), _arrow(CAPTURES)), CAPTURES)


def convert_archives(spark: SparkSession, source: str, target: str, newest: Column | None = None, min_bytes: int = 0) -> DataFrame:
    """Write each ARC file of ``source`` as a WARC file into ``target``; returns ``path`` and ``records`` of the files written.

    HTTP answers become ``response`` records, all others ``resource`` records.
    Of captures with equal payloads of ``min_bytes`` or more, the one with the
    greatest ``newest`` (a column over ``arc_captures``; by default the date),
    then the greatest record id, keeps its payload. The others become
    ``revisit`` records that name it. A record that is shorter than its
    declared length, or has no valid header line, stops the conversion with an
    error that names the file. Files without records and empty folders are fine.
    """
    captures = arc_captures(spark, source).where(F.col("payload_bytes") >= min_bytes)
    order = F.struct((F.col("date") if newest is None else newest).alias("newest"), "record_id")
    rows = captures.select("digest", "file", order.alias("order"), F.struct("record_id", "url", "date").alias("capture")).checkpoint()
    kept = (rows.groupBy("digest").agg(F.max(F.struct("order", "capture"))["capture"].alias("same"), F.count(F.lit(1)).alias("_n"))
            .where("_n > 1").drop("_n"))
    revisits = (rows.join(kept, "digest").where("capture.record_id <> same.record_id").groupBy("file")
                .agg(F.collect_list(F.struct(F.col("capture.record_id").alias("record_id"), "same")).alias("revisits")))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            name = posixpath.basename(row["path"])
            same = {r["record_id"]: r["same"] for r in row["revisits"] or []}
            path = posixpath.join(target, name.replace(".arc", ".warc"))
            records = 0

            def pieces() -> Iterator[bytes]:
                nonlocal records
                with open_archive(row["path"]) as stream:
                    for number, header, content in read_arc(stream, name):
                        record = described(name, number, header, content)
                        records += 1
                        yield warc_record(record, same.get(record["record_id"]))

            write_whole(path, pieces())
            yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([records], pa.int64())})

    files = _paths(spark, source, "*.{arc,arc.gz}")
    return (files.join(revisits, files["path"] == revisits["file"], "left").select("path", "revisits")
            .mapInArrow(written, "path string, records long").checkpoint())


def warc_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the WARC files of a folder but ``warcinfo``; digests are worked out from the payloads that are there.

    Revisits have no payload and the digest that they were written with; their
    ``payload_bytes`` is null and ``refers_to`` holds the id of the record that has it.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        for path in (p for b in batches for p in b.column("path").to_pylist()):
            with open_archive(path) as stream:
                for fields, block in read_warc(stream, path):
                    if fields["warc-type"] == "warcinfo":
                        continue
                    head, payload = split_http(block)
                    revisit = fields["warc-type"] == "revisit"
                    yield {"file": path, "record_id": fields["warc-record-id"], "type": fields["warc-type"],
                           "url": fields["warc-target-uri"], "date": fields["warc-date"],
                           "http_headers": list(header_fields(head).items()),
                           "digest": fields["warc-payload-digest"].removeprefix("sha1:") if revisit else base32_sha1(payload),
                           "payload_bytes": None if revisit else len(payload), "refers_to": fields.get("warc-refers-to"),
                           "payload": payload if payloads and not revisit else None}

    return _paths(spark, folder, "*.{warc,warc.gz}").mapInArrow(lambda b: _batches(rows(b), _arrow(RECORDS)), RECORDS)
