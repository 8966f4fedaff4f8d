"""Keep the vendor call table current from a stream of arriving call-metric loads.

Loads arrive as Parquet files in an inbox folder. Structured Streaming tracks
which files were processed in its checkpoint, so a stopped job resumes after
the last committed micro-batch. Each micro-batch is merged into the current
table with the order-free, idempotent merge of :mod:`caseflow.operators.vendor_calls`
and published as a new snapshot version; a micro-batch replayed after a crash
merges to the same table. Rows are never dropped for lateness: there is no
watermark, because a correction may arrive weeks after its call date and must
still win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators import vendor_calls as vc
from caseflow.plans import snapshots
from caseflow.sources import tables


def current_table(spark: SparkSession, table: str) -> DataFrame | None:
    return snapshots.latest(spark, table)


def run_vendor_call_stream(
    spark: SparkSession, inbox: str, table: str, checkpoint: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Process every file now in ``inbox`` (resuming from ``checkpoint``), then stop; returns the table."""
    source = (
        spark.readStream.schema(tables.VENDOR_CALLS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(inbox)
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        merged = vc.merge_calls(current_table(spark, table), batch)
        snapshots.publish(spark, table, merged)

    query = (
        source.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName("vendor_call_loads")
        .start()
    )
    query.awaitTermination()
    out = current_table(spark, table)
    if out is None:
        return spark.createDataFrame([], tables.VENDOR_CALLS)
    return out.select(*vc.OUTPUT)
