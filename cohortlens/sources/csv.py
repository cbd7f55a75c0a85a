"""Reading headed CSV exports whose delimiter may be ',' or ';'.

The delimiter is chosen per file from its head: ';' when the first 8,192
characters hold more ';' than ',', else ','.  A head can mislead (a ';' file
full of comma-separated lists), so callers may name a file's delimiter.  Heads
are read through Hadoop's file systems, which reach every store that Spark
reads; files are then grouped by (delimiter, header) and each group is read
with one ``spark.read.csv`` call, so reordered or extra columns map by name.
Every column reads as a string.

Fields may hold line breaks, and Spark can't split such a file: one task reads it.
Large files are therefore first scanned as plain lines, and split like any other
text unless a quoted field goes on in the next line.
"""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HEAD_CHARS = 8192
# Bytes first read of a file: enough for HEAD_CHARS characters of UTF-8.
HEAD_BYTES = 4 * HEAD_CHARS
BOM = "﻿"
# Files beyond this size are worth a scan to find out whether they can be split.
LARGE_BYTES = 128 << 20


class MissingHeader(ValueError):
    """A CSV export lacks a required column."""


class CsvFile(NamedTuple):
    path: str
    delimiter: str
    header: tuple[str, ...]
    size: int

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


def read_header(head: str, whole: bool, delimiter: str | None = None) -> tuple[str, tuple[str, ...]] | None:
    """Delimiter and header names from a file's first characters.

    None when the header goes on beyond ``head``; ``whole`` says that the file doesn't.
    """
    text = head.removeprefix(BOM)
    if delimiter is None:
        sample = text[:HEAD_CHARS]
        delimiter = ";" if sample.count(";") > sample.count(",") else ","
    lines = io.StringIO(text, newline="")
    header = next((record for record in csv.reader(lines, delimiter=delimiter) if record), [])
    if lines.tell() == len(text) and not whole:
        return None
    return delimiter, tuple(header)


def csv_files(spark: SparkSession, paths: Sequence[str], delimiters: Mapping[str, str] | None = None) -> Iterator[CsvFile]:
    """Every ``.csv`` file under ``paths`` with its dialect.

    ``delimiters`` maps file names to delimiters that win over the detected ones.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for path in paths:
        root = jvm.org.apache.hadoop.fs.Path(path)
        fs = root.getFileSystem(conf)
        listing = fs.listFiles(root, True)
        while listing.hasNext():
            status = listing.next()
            file, size = status.getPath(), status.getLen()
            if not file.getName().endswith(".csv") or file.getName()[0] in "._":
                continue
            given, found, want = (delimiters or {}).get(file.getName()), None, HEAD_BYTES
            while found is None:
                stream = fs.open(file)
                try:
                    raw = bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, min(want, size)))
                finally:
                    stream.close()
                found = read_header(raw.decode("utf-8", errors="replace"), want >= size, given)
                want *= 4
            yield CsvFile(file.toString(), *found, size)


def _literal_path(path: str) -> str:
    """A path whose characters stand for themselves where Spark expects a pattern."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def _file_path() -> Column:
    """The path of each row's file; Spark reports it in URL form, where '+' stands for itself."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def splittable_files(spark: SparkSession, files: Sequence[CsvFile]) -> set[str]:
    """Paths of the files in which no quoted field holds a line break.

    A field that goes on in the next line leaves an odd number of quotes in this one.
    """
    if not files:
        return set()
    lines = spark.read.text([_literal_path(f.path) for f in files]).where(F.col("value").contains('"'))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    # One row per file at most.
    broken = lines.where(quotes % 2 == 1).select(_file_path().alias("path")).distinct().collect()
    return {f.path for f in files} - {row["path"] for row in broken}


def _read_alike(spark: SparkSession, files: Sequence[CsvFile], split: bool) -> DataFrame:
    """One CSV read for files sharing a delimiter and header, and whether they can be split."""
    header = files[0].header
    schema = ", ".join(f"`_c{i}` string" for i in range(len(header)))
    df = (
        spark.read.option("header", True)
        .option("sep", files[0].delimiter)
        .option("multiLine", not split)
        .option("escape", '"')
        .option("quote", '"')
        .option("maxColumns", max(20480, 2 * len(header)))
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .option("encoding", "UTF-8")
        .schema(schema)
        .csv([_literal_path(f.path) for f in files])
    )
    return df.select(
        *[F.col(f"_c{i}").alias(n or f"_c{i}") for i, n in enumerate(header)],
        _file_path().alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
    )


def csv_auto_scan(
    spark: SparkSession, paths: Sequence[str], required: Sequence[str] = (), delimiters: Mapping[str, str] | None = None,
    large_bytes: int = LARGE_BYTES,
) -> DataFrame:
    """All rows of the CSV files under ``paths`` as string columns, with their place.

    ``_file`` is the file's path and ``_block`` the byte where the part of it
    begins that the row's task read.  Fails with :class:`MissingHeader` when a file lacks a ``required`` column.
    """
    alike: dict[tuple, list[CsvFile]] = defaultdict(list)
    files = list(csv_files(spark, paths, delimiters))
    split = splittable_files(spark, [f for f in files if f.size > large_bytes])
    for file in files:
        for column in required:
            if column not in file.header:
                raise MissingHeader(f"{file.name} has no column {column}")
        alike[file.delimiter, file.header, file.path in split].append(file)
    if not alike:
        raise FileNotFoundError(f"no CSV files under {list(paths)}")
    frames = [_read_alike(spark, group, parts) for (_, header, parts), group in alike.items() if header]
    if not frames:
        return spark.createDataFrame([], "_file string, _block bigint")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def source_profile(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """(file, rows, delimiter, columns) per CSV file: a load audit."""
    files = [(f.path, f.name, f.delimiter, list(f.header[:6])) for f in csv_files(spark, paths)]
    dialects = spark.createDataFrame(files, "path string, file string, delimiter string, columns array<string>")
    rows = csv_auto_scan(spark, paths).groupBy(F.col("_file").alias("path")).agg(F.count(F.lit(1)).alias("rows"))
    return dialects.join(rows, "path", "left").select(
        "file", F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"), "delimiter", "columns"
    )
