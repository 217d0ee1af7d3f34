"""CSV exports: UTF-8 with exact round trip, and ISO-8859-1 with an encodability check.

Each export is written by Spark's CSV writer in parallel, one part file per
partition, into a folder of its own. Nothing already on disk is deleted:
every export gets a new sub-folder named by its start time, so the newest
folder (sorted by name) is the current export, and earlier ones stay until
the owner of the folder removes them.
"""

from __future__ import annotations

import os
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from enerlake.operators.ordinals import with_row_index

# Text formats of the exported values: ISO dates and ISO 8601 instants with
# microseconds and offset (the session time zone is UTC).
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Writer and reader settings shared by both sides of the round trip: comma
# separated, inner quotes doubled, blanks kept, null as an empty field and
# the empty string as "" (written quoted; the reader turns a quoted empty
# field back into the empty string by default).
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
}

# A file with line breaks inside fields is read back by one task, so files are
# kept to so many rows.
ROWS_PER_FILE = 200_000

LATIN1 = "ISO-8859-1"
# Java regex for any character outside ISO-8859-1 (code points above U+00FF).
OUTSIDE_LATIN1 = r"[^\x{0}-\x{FF}]"


def new_export_folder(root: str, name: str) -> str:
    """A new folder for one export under ``root``; later exports sort after earlier ones."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return os.path.join(root, name, f"export-{stamp}-{uuid.uuid4().hex[:8]}")


def write_csv(df: DataFrame, folder: str, encoding: str = "UTF-8") -> None:
    """Write ``df`` as header-first CSV part files into a folder that must not exist yet."""
    (df.write.mode("errorifexists").options(**CSV_OPTIONS).option("encoding", encoding)
     .option("maxRecordsPerFile", ROWS_PER_FILE).csv(folder))


def read_csv(spark: SparkSession, folder: str, schema: StructType, encoding: str = "UTF-8") -> DataFrame:
    """Read an export back with its declared schema.

    ``multiLine`` lets quoted fields hold line breaks; files stay the unit of
    parallelism, and the writer starts a new one after ``ROWS_PER_FILE`` rows.
    """
    # An unquoted empty field is null; a quoted one ("") is the empty string.
    # The parser reports the former as ``nullValue``, so it is set to a
    # character CSV text never holds to keep the two apart.
    options = {**{k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"}, "nullValue": "\u0000"}
    return (spark.read.options(**options).option("encoding", encoding).option("multiLine", "true")
            .option("mode", "FAILFAST").schema(schema).csv(folder))


def export_utf8(df: DataFrame, root: str, name: str) -> str:
    """Export ``df`` as UTF-8 CSV without a row index; returns the export folder."""
    folder = new_export_folder(root, name)
    write_csv(df, folder)
    return folder


def latin1_problems(df: DataFrame) -> DataFrame:
    """One row: the row count and how many rows hold a character outside ISO-8859-1."""
    texts = [F.col(f.name) for f in df.schema.fields if isinstance(f.dataType, StringType)]
    bad = reduce(lambda a, b: a | b, [F.coalesce(c.rlike(OUTSIDE_LATIN1), F.lit(False)) for c in texts],
                 F.lit(False))
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(bad, 1)).alias("unencodable"))


def export_latin1(df: DataFrame, root: str, name: str, with_index: bool) -> tuple[int, str]:
    """Export ``df`` as ISO-8859-1 CSV unless a value or column name cannot be encoded.

    Returns ``(rows, status)``; status is ``written`` or ``failed``. The
    check runs before writing, so no character is ever replaced silently.
    """
    stats = latin1_problems(df).first()
    names_ok = all(all(ord(ch) <= 0xFF for ch in c) for c in df.columns)
    if stats["unencodable"] or not names_ok:
        return stats["rows"], "failed"
    out = with_row_index(df, "index") if with_index else df
    write_csv(out, new_export_folder(root, name), LATIN1)
    return stats["rows"], "written"
