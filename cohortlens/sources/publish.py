"""Publishing report datasets as JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def json_publish(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write ``df`` as JSON lines under ``path``, replacing what was there.

    Non-ASCII text is written as UTF-8, not escaped, and null fields are kept
    as explicit nulls so every record carries every field.  ``compression`` is
    "none" or a codec such as "gzip", which shows in the files' names.
    """
    (
        df.write.mode("overwrite")
        .option("ignoreNullFields", False)
        .option("encoding", "UTF-8")
        .option("compression", compression)
        .json(path)
    )


def read_published(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a published dataset back with its schema."""
    return spark.read.schema(schema).json(path)
