"""CSV files in and out.

Columns are matched by header name, never by position: files may list their
columns in any order and carry extra columns. Headers are read from the first
line of each file, so the data is scanned only once. Every field is read as text so
that typing and validation happen in one place (see ``functions.parsing``).

Text survives a round trip unchanged: fields may hold commas, quotes, backslashes
and line breaks, null is an empty field and empty text a quoted empty one. A field
may span lines, so a file is read by one task; write large tables in many files.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

# Written as ISO 8601 with microseconds and offset, which any session reads back exactly.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
ROWS_PER_FILE = 1_000_000


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """A reader that keeps every text as written, and tells null from empty text.

    Spark replaces an empty field by the null marker before it looks for that marker
    among all values, so the marker must be a text that no file can hold: a new one
    for each reader.
    """
    return spark.read.options(
        header=True, inferSchema=False, multiLine=True, escape='"', nullValue=uuid.uuid4().hex, emptyValue="",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )


def _header_fields(line):
    return F.transform(F.split(line, ","), lambda f: F.btrim(f, F.lit(" \t\"")))


def _first_lines(batches):
    """For each file path, its first line (read with Arrow's filesystem layer), else null."""
    import pandas as pd
    import pyarrow.fs as pafs

    for batch in batches:
        lines = []
        for uri in batch["file"]:
            try:
                fs, path = pafs.FileSystem.from_uri(uri)
                with fs.open_input_stream(path) as stream:
                    head = b""
                    while b"\n" not in head:
                        chunk = stream.read(65536)
                        if not chunk:
                            break
                        head += chunk
                lines.append(head.split(b"\n", 1)[0].rstrip(b"\r").decode("utf-8-sig"))
            except (OSError, ValueError, UnicodeDecodeError):
                lines.append(None)
        yield pd.DataFrame({"file": batch["file"], "value": lines})


def _headers_by_scan(spark: SparkSession, files: list[str], wanted: list[str]) -> list[tuple[str, str]]:
    """(file, header) pairs found by scanning the files' lines for one naming every wanted column."""
    lines = spark.read.text(files).select(F.input_file_name().alias("file"), "value")
    fields = _header_fields(F.col("value"))
    is_header = F.lit(True)
    for name in wanted:
        is_header = is_header & F.array_contains(fields, name)
    return [(r["file"], r["value"]) for r in lines.where(is_header).select("file", "value").distinct().collect()]


def read_csv_by_header(
    spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Read CSV files with a header row and return ``columns`` (as text) by name.

    The files are listed from Spark's file index (no data read), and the first
    line of each file is read inside tasks — one small read per file, in
    parallel — so the data itself is scanned once. Files are grouped by header
    and each group is read by Spark's CSV reader with its own header; the
    groups are unioned. Files whose first line cannot be read that way fall
    back to a distributed scan for their header line. Only one small row per
    file (its path and header) reaches the driver, as with Spark's own listing.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    wanted = list(columns)
    files = spark.read.text(paths).inputFiles()
    if not files:
        raise ValueError(f"no CSV files under {paths}")
    listing = spark.createDataFrame([(f,) for f in files], "file string")
    slices = max(1, min(len(files) // 64 + 1, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    firsts = listing.repartition(slices).mapInPandas(_first_lines, "file string, value string").collect()
    found = [(r["file"], r["value"]) for r in firsts if r["value"] is not None]
    unread = [r["file"] for r in firsts if r["value"] is None]
    if unread:
        found += _headers_by_scan(spark, unread, wanted)
    groups: dict[str, list[str]] = {}
    headerless = sorted(set(files) - {file for file, _ in found})
    for file, header in found:
        names = [f.strip(" \t\"") for f in header.split(",")]
        if all(name in names for name in wanted):
            groups.setdefault(header, []).append(file)
        else:
            headerless.append(file)
    if headerless:
        raise ValueError(
            f"{len(headerless)} CSV file(s) have no header naming all of {wanted}, e.g. {headerless[0]}"
        )
    frames = []
    for group_files in groups.values():
        frames.append(csv_reader(spark).csv(sorted(group_files)).select(*wanted))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, replacing whatever ``path`` held.

    Spark writes a folder of part files in parallel; no order is promised. Times
    are written with their offset from UTC. :func:`csv_reader` reads the same values back.
    """
    columns = [F.date_format(c, TIME_FORMAT).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    df.select(*columns).write.mode("overwrite").options(
        header=True, escape='"', nullValue="", emptyValue='""', maxRecordsPerFile=ROWS_PER_FILE,
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    ).csv(path)
