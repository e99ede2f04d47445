"""Helpers for starting streams and replaying stored tables through them."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tapemill.sources.arrivals import with_delivery_number
from tapemill.sources.dataset import repartition_small_scan
from tapemill.sources.files import FileSystem
from tapemill.sources.inbox import quarantine_corrupt_records
from tapemill.sources.landing import LandingZone
from tapemill.sources.scratch import new_scratch_path
from tapemill.sources.warehouse import Warehouse

POLL_INTERVAL = "5 minutes"
DELIVERY_COUNT = 3

StreamStarter = Callable[..., StreamingQuery]


def start_batch_stream(
    sources: Sequence[tuple[LandingZone, str]],
    warehouse: Warehouse,
    name: str,
    every: str | None,
    batch_handler: Callable[..., None],
    numbered: bool = False,
) -> StreamingQuery:
    """Start a micro-batch stream over (landing zone, schema) pairs, quarantining corrupt records.

    ``batch_handler`` receives the warehouse, one DataFrame per zone and, if ``numbered``, the batch
    ID. It may receive the same batch again after a failure. The checkpoint is stored in the
    warehouse, alongside the target tables.
    """
    streams = [zone.stream(warehouse.spark, schema) for zone, schema in sources]
    streams = [
        stream.withColumn("_zone", F.lit(zone_index))
        for zone_index, stream in enumerate(streams)
    ]
    combined_stream = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), streams
    )
    zone_columns = [StructType.fromDDL(schema).names for _, schema in sources]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        valid_records = quarantine_corrupt_records(warehouse, batch)
        zone_batches = [
            valid_records.filter(F.col("_zone") == zone_index).select(columns)
            for zone_index, columns in enumerate(zone_columns)
        ]
        batch_handler(warehouse, *zone_batches, *([batch_id] if numbered else []))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = combined_stream.writeStream.option(
        "checkpointLocation", f"{warehouse.root}/_streams/{name}"
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def replay(
    start_stream: StreamStarter,
    tables: Sequence[tuple[DataFrame, str]],
    delivery_count: int = DELIVERY_COUNT,
) -> None:
    """Backfill a stream from stored tables, given as (DataFrame, arrival time column) pairs.

    Rows are landed unchanged, one delivery at a time. After each, ``start_stream`` is called with
    one landing zone per table. The stream resumes from its checkpoint and stops once caught up.
    """
    spark = tables[0][0].sparkSession
    folders = [new_scratch_path(spark, "replay") for _ in tables]
    fs = FileSystem(spark, folders[0])
    for folder, (df, arrival_column) in zip(folders, tables):
        deliveries = repartition_small_scan(
            with_delivery_number(df, arrival_column, delivery_count)
        )
        deliveries.write.partitionBy("delivery").parquet(f"{folder}/waiting")
        fs.make_folder(f"{folder}/landed")
    for delivery_number in range(delivery_count):
        for folder in folders:
            if fs.exists(
                delivery_path := f"{folder}/waiting/delivery={delivery_number}"
            ):
                fs.move(delivery_path, f"{folder}/landed/{delivery_number}")
        start_stream(
            *[LandingZone(f"{folder}/landed") for folder in folders]
        ).awaitTermination()
