"""The whole report job: validate inputs, compute, publish, switch snapshot.

Each run writes into a new version folder under the output folder: the
enriched member and consumption tables (reused by every dataset), then the
twelve datasets as gzipped JSON records, then a manifest of datasets, row counts and
run date.  Only after the manifest is written is the version published, by
atomically creating a marker file, so readers always see one
complete snapshot and a run stopped half-way changes nothing they see.
The same job serves scheduled, manual and local runs.  Earlier versions are
left in place; retention is the storage owner's choice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans.report import AdoptionReport, as_of_text
from cohortlens.plans.storage import exists, fresh_folder, read_text, write_text_atomically
from cohortlens.rules import Rules
from cohortlens.sources.publish import json_publish
from cohortlens.sources.tables import load_exports, load_rules

PUBLISHED = "_published"
# Datasets written at the same time; each write is its own Spark job.
PUBLISH_THREADS = 4
MANIFEST = "manifest"


def current_snapshot(spark: SparkSession, out: str) -> str | None:
    """The newest published version folder, or None before the first run.

    Publishing a version creates one marker file named after the publish
    time and the version; the newest marker names the current snapshot.
    """
    markers = _list_files(spark, f"{out}/{PUBLISHED}")
    if not markers:
        return None
    version = read_text(spark, f"{out}/{PUBLISHED}/{markers[-1]}")
    return f"{out}/{version.strip()}"


def _list_files(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile()]
    return sorted(n for n in names if not n.startswith(".") and not n.endswith(".tmp"))


def snapshot_refresh(
    spark: SparkSession, folder: str, out: str, rules: Rules, run_date: dt.date
) -> DataFrame:
    """Recompute every dataset from the exports in ``folder`` and publish to ``out``.

    Returns the manifest: (dataset, rows, as_of) per published dataset.
    """
    exports = load_exports(spark, folder, validate=True)
    report = AdoptionReport(spark, exports, load_rules(spark, folder), rules, run_date)
    version = f"v-{run_date.isoformat()}-{uuid.uuid4().hex[:12]}"
    base = f"{out}/{version}"

    # All datasets read the enriched tables, which are written once.
    report.write_enriched(f"{base}/_tables")

    def publish(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = item
        written = Observation()
        json_publish(df.observe(written, F.count(F.lit(1)).alias("rows")), f"{base}/{name}", compression="gzip")
        return name, written.get["rows"]

    with ThreadPoolExecutor(max_workers=PUBLISH_THREADS) as pool:
        counts = list(pool.map(publish, report.published().items()))
    as_of = as_of_text(run_date)
    manifest = spark.createDataFrame(
        [(n, r, as_of) for n, r in counts], "dataset string, rows bigint, as_of string"
    )
    manifest.coalesce(1).write.mode("errorifexists").json(f"{base}/{MANIFEST}")
    if not exists(spark, f"{base}/{MANIFEST}/_SUCCESS"):
        raise OSError(f"manifest of {base} was not committed")
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    write_text_atomically(spark, f"{out}/{PUBLISHED}/{stamp}-{version}", version)
    return read_manifest(spark, out)


def read_manifest(spark: SparkSession, out: str) -> DataFrame:
    current = current_snapshot(spark, out)
    if current is None:
        raise FileNotFoundError(f"no snapshot published under {out}")
    return spark.read.schema("dataset string, rows bigint, as_of string").json(
        f"{current}/{MANIFEST}"
    )


def read_dataset(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A dataset of the current snapshot."""
    current = current_snapshot(spark, out)
    if current is None:
        raise FileNotFoundError(f"no snapshot published under {out}")
    return spark.read.json(f"{current}/{name}")


def published_records(report: AdoptionReport) -> DataFrame:
    """(dataset, record): every record of the published datasets, its fields as text.

    The enriched tables are written once and shared by all datasets.
    """
    report.write_enriched(fresh_folder(report.spark, "records"))
    parts = []
    for name, df in report.published().items():
        fields = [x for c in df.columns if c != "row_no" for x in (F.lit(c), F.col(c).cast("string"))]
        parts.append(df.select(F.lit(name).alias("dataset"), F.create_map(*fields).alias("record")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
