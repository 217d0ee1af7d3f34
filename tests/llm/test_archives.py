"""ARC files written by hand for these tests, converted to WARC and read back."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from enerlake.llm.archives import arc_captures, base32_sha1, convert_archives, warc_records

PAGE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
#: A page that holds what looks like the next record.
DECOY = PAGE + b"<p>\n\nhttp://made.up/ 192.0.2.9 19990101000000 text/html 5\nhello\n"


def record(fields: str, content: bytes) -> bytes:
    return f"{fields} {len(content)}\n".encode() + content + b"\n"


def version_block(version: int, name: str) -> bytes:
    return record(f"filedesc://{name} 0.0.0.0 19970101000000 text/plain", f"{version} 0 made-up\nURL ...\n".encode())


@pytest.fixture()
def folders():
    root = tempfile.mkdtemp(prefix="archives-")
    os.mkdir(f"{root}/arc")
    first = (version_block(1, "one.arc") + record("http://a.example/ 192.0.2.1 19970102030405 text/html", PAGE + b"same")
             + record("http://b.example/x y 192.0.2.2 1998 text/html", DECOY)
             + record("dns:a.example 192.0.2.1 19970102030405 text/dns", b"a.example. 1 IN A 192.0.2.1"))
    second = [version_block(2, "two.arc.gz"),
              record("http://c.example/ 192.0.2.3 20010101000000 text/html 200 - - 77 two.arc.gz", PAGE + b"same"),
              record("http://d.example/ 192.0.2.3 20010101000001 text/html 200 - - 99 two.arc.gz", PAGE),
              record("http://e.example/ 192.0.2.3 20010101000002 text/html 200 - - 99 two.arc.gz", b"HTTP/1.0 204 No Content\n\n")]
    with open(f"{root}/arc/one.arc", "wb") as out:
        out.write(first)
    with open(f"{root}/arc/two.arc.gz", "wb") as out:
        out.write(b"".join(map(gzip.compress, second)))
    return f"{root}/arc", f"{root}/warc"


def test_records_keep_their_content_and_equal_payloads_are_stored_once(spark, folders):
    old, new = folders
    written = {os.path.basename(r["path"]): r["records"] for r in convert_archives(spark, old, new).collect()}
    assert written == {"one.warc": 4, "two.warc.gz": 4} and sorted(os.listdir(new)) == sorted(written)
    rows = {r["url"]: r for r in warc_records(spark, new).collect()}
    assert {u: r["type"] for u, r in rows.items()} == {
        "http://a.example/": "revisit", "http://b.example/x y": "response", "dns:a.example": "resource",
        "http://c.example/": "response", "http://d.example/": "revisit", "http://e.example/": "response"}
    assert rows["http://a.example/"]["refers_to"] == rows["http://c.example/"]["record_id"]
    assert rows["http://a.example/"]["digest"] == base32_sha1(b"same") and rows["http://a.example/"]["payload"] is None
    assert rows["http://a.example/"]["http_headers"] == {"content-type": "text/html"}
    assert rows["http://b.example/x y"]["payload"] == DECOY[len(PAGE):]
    assert rows["http://b.example/x y"]["date"] == "1998-01-01T00:00:00Z"
    assert rows["dns:a.example"]["payload"] == b"a.example. 1 IN A 192.0.2.1"
    assert rows["http://e.example/"]["payload"] == b"" and rows["http://e.example/"]["payload_bytes"] == 0


def test_a_second_conversion_writes_the_same_files(spark, folders):
    old, new = folders

    def contents():
        return {name: open(os.path.join(new, name), "rb").read() for name in os.listdir(new)}

    convert_archives(spark, old, new)
    before = contents()
    convert_archives(spark, old, new)
    assert contents() == before


def test_order_and_size_decide_which_capture_stays_whole(spark, folders):
    old, new = folders
    convert_archives(spark, old, new, newest=-F.col("date").substr(1, 4).cast("int"), min_bytes=1)
    rows = {r["url"]: r for r in warc_records(spark, new, payloads=False).collect()}
    assert rows["http://c.example/"]["refers_to"] == rows["http://a.example/"]["record_id"]
    assert rows["http://d.example/"]["type"] == rows["http://e.example/"]["type"] == "response"


def test_a_cut_file_stops_the_conversion_and_an_empty_folder_does_not(spark, folders):
    old, new = folders
    empty = tempfile.mkdtemp(prefix="archives-")
    assert convert_archives(spark, empty, new).count() == 0 and arc_captures(spark, empty).count() == 0
    with open(f"{old}/cut.arc", "wb") as out:
        out.write(version_block(1, "cut.arc") + b"http://f.example/ - 2001 text/html 999\nHTTP/1.1 200 OK\n")
    with pytest.raises(PythonException, match="cut.arc: record 1: 999 bytes are declared"):
        convert_archives(spark, old, new)
