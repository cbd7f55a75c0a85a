"""Append-only ledgers of per-batch partial results, merged on read.

Streams, upserts and incremental runs all fold new rows into kept figures.
A ledger stores, per batch, the batch's partial tables (counts, distinct
pairs, latest row per key) under ``<root>/parts/<batch>/<attempt>/`` and
commits the batch by writing a marker naming the attempt, last.  Readers
union the committed attempts only, so a batch that failed half-way is
invisible, a replayed batch (same id) is skipped, and nothing is ever
overwritten or removed.  The merge functions are associative, so results do
not depend on how rows were cut into batches.

A ledger of many batches is slow to read, so now and then they are merged into
one set of tables under ``<root>/merged/``.  Readers take the newest set and the
batches committed since; the batches that it covers stay known as committed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans.storage import exists, read_text, write_text_atomically


# Batches that readers may have to open one by one before they are merged.
LONGEST = 50


def added_up(table: DataFrame, measures: tuple[str, ...] = ("n", "late")) -> DataFrame:
    """A table of partial counts or distinct pairs with equal keys put together."""
    counts = [c for c in table.columns if c in measures]
    keys = [c for c in table.columns if c not in measures]
    return table.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts]) if counts else table.distinct()


class Merged(NamedTuple):
    """The newest merged tables and the (batch, attempt, meta) rows they cover."""

    path: str | None
    covered: list[tuple[str, str, str]]


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


class Ledger:
    """Per-batch partial tables under ``root`` with commit markers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _marker(self, batch: str) -> str:
        return f"{self.root}/parts/{batch}/_COMMITTED"

    def committed(self, batch: str) -> bool:
        return exists(self.spark, self._marker(batch))

    def write_batch(self, batch: str, tables: dict[str, DataFrame], meta: str = "") -> bool:
        """Write and commit a batch's tables; False when it was committed before."""
        if self.committed(batch):
            return False
        attempt = uuid.uuid4().hex[:12]
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(
                f"{self.root}/parts/{batch}/{attempt}/{name}"
            )
        write_text_atomically(self.spark, self._marker(batch), f"{attempt}\n{meta}")
        return True

    def _merged(self) -> Merged:
        for number in reversed(_list_dirs(self.spark, f"{self.root}/merged")):
            text = read_text(self.spark, f"{self.root}/merged/{number}/_COMMITTED")
            if text is not None:
                attempt, *rows = text.split("\n")
                return Merged(f"{self.root}/merged/{number}/{attempt}", [tuple(r.split("\t")) for r in rows])
        return Merged(None, [])

    def _since(self, merged: Merged) -> list[tuple[str, str, str]]:
        """The committed batches that the merged tables don't cover."""
        known, out = {batch for batch, _, _ in merged.covered}, []
        for batch in _list_dirs(self.spark, f"{self.root}/parts"):
            text = None if batch in known else read_text(self.spark, self._marker(batch))
            if text is not None:
                attempt, _, meta = text.partition("\n")
                out.append((batch, attempt.strip(), meta.strip()))
        return out

    def batches(self) -> list[tuple[str, str, str]]:
        """(batch, attempt, meta) of every committed batch, in name order."""
        merged = self._merged()
        return sorted(merged.covered + self._since(merged))

    def read(self, name: str, schema: str) -> DataFrame:
        """Union of table ``name`` over all committed batches."""
        merged = self._merged()
        paths = [f"{self.root}/parts/{b}/{a}/{name}" for b, a, _ in self._since(merged)]
        if merged.path:
            paths.append(f"{merged.path}/{name}")
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def merge(
        self, tables: Mapping[str, str], reduce: Callable[[DataFrame], DataFrame] = added_up, longest: int = LONGEST
    ) -> bool:
        """Merge all batches into one set of tables if more than ``longest`` came since the last time.

        ``tables`` has every table's schema by name.  ``reduce`` puts rows
        together that readers would put together anyway.  A run that stops before
        its commit changes nothing.
        """
        merged = self._merged()
        since = self._since(merged)
        if len(since) <= longest:
            return False
        number = f"{len(merged.covered) + len(since):012d}"
        attempt = uuid.uuid4().hex[:12]
        for name, schema in tables.items():
            reduce(self.read(name, schema)).write.mode("errorifexists").parquet(f"{self.root}/merged/{number}/{attempt}/{name}")
        covered = ["\t".join(row) for row in sorted(merged.covered + since)]
        write_text_atomically(self.spark, f"{self.root}/merged/{number}/_COMMITTED", "\n".join([attempt, *covered]))
        return True
