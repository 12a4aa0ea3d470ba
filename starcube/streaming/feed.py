"""Keep the stored warehouse current from the encounter feed as a stream.

The feed is read with Structured Streaming, in any split into micro-batches.
Each one is merged into the stored fact, which keeps the latest version seen
of every visit: an older version changes nothing however late it arrives, and
only the visit months that a batch touches are rewritten. The state lies in the
warehouse, so the stream itself carries none.

A restart resumes at the first batch that was not committed. If that batch had
been merged before the stop, merging it again changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcube.functions import calendar as cal
from starcube.plans.warehouse import FACT_TABLE, MONTH, merge_encounter_versions, new_warehouse
from starcube.sources.tables import ENCOUNTERS
from starcube.sources.warehouse import Warehouse

DAILY_TABLE = "daily_revenue"


def refresh_daily_revenue(wh: Warehouse, months: Sequence[str]) -> None:
    """Revenue and encounters per visit day and wing, computed anew for some months."""
    fact = wh.table(FACT_TABLE).filter(F.col(MONTH).isin(list(months)))
    daily = fact.groupBy(cal.calendar_date("date").alias("visit_date"), "wing", MONTH).agg(
        F.coalesce(F.sum("total_bill_ksh"), F.lit(0).cast("bigint")).alias("revenue"),
        F.count(F.lit(1)).alias("encounters"))
    if wh.exists(DAILY_TABLE):
        wh.replace_partitions(DAILY_TABLE, daily, months)
    else:
        wh.write(DAILY_TABLE, daily, MONTH)


def start_feed(spark: SparkSession, feed_path: str, wh: Warehouse, checkpoint: str, daily: bool = False,
               max_files_per_trigger: int | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Start a stream that merges the feed into a warehouse, and keeps ``daily_revenue`` if asked.

    Without ``processing_time`` the query processes everything present and
    stops; otherwise it runs on such triggers until stopped.
    """
    def merge(batch: DataFrame, _: int) -> None:
        merge_encounter_versions(wh, batch)
        if daily:
            # All months of the batch, also those that a merge before a stop has changed already.
            months = [r[0] for r in batch.select(cal.month_text("date")).distinct().collect()]
            if months:
                refresh_daily_revenue(wh, months)

    reader = spark.readStream.schema(ENCOUNTERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(feed_path).writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    when = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**when).start()


def run_feed(spark: SparkSession, feed_path: str, target: str, checkpoint: str, daily: bool = False,
             max_files_per_trigger: int | None = None) -> Warehouse:
    """Process everything in the feed now, resuming from the checkpoint; return the warehouse."""
    wh = new_warehouse(spark, target, database=None)
    start_feed(spark, feed_path, wh, checkpoint, daily, max_files_per_trigger).awaitTermination()
    return wh
