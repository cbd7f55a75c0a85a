"""Running a file stream micro-batch by micro-batch into a ledger.

Structured Streaming tracks which files each micro-batch read in its
checkpoint folder; ``foreachBatch`` reduces every micro-batch to partial
tables and commits them to a :class:`~cohortlens.plans.ledger.Ledger` under
the micro-batch id.  A restarted query replays at most the last uncommitted
micro-batch with the same id, which the ledger either skips (already
committed) or writes afresh, so no row is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans.ledger import Ledger

Partials = Callable[[DataFrame], dict[str, DataFrame]]


def file_stream(spark: SparkSession, landing: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Parquet files landing in a folder, read as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def run_into_ledger(
    stream: DataFrame,
    checkpoint: str,
    ledger: Ledger,
    partials: Partials,
    after_batch: Callable[[], None] | None = None,
) -> None:
    """Process everything available now, committing each micro-batch's partials."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        ledger.write_batch(f"{batch_id:012d}", partials(batch))
        if after_batch is not None:
            after_batch()

    query = (
        stream.writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
