"""Incremental file ingestion from landing zones, with quarantining of corrupt records.

Progress is tracked by file rather than by event time, so late-arriving rows are never dropped.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.functions.columns import mask_access_keys
from tapemill.sources import layout
from tapemill.sources.landing import LandingZone
from tapemill.sources.scratch import checkpointed
from tapemill.sources.warehouse import Warehouse


def discover_new_deliveries(
    warehouse: Warehouse, job_name: str, *zones: LandingZone
) -> Iterator[list[LandingZone]]:
    """Yield the zones restricted to files that are new or modified since the job processed them.

    Files are yielded oldest first, in batches of the first zone's ``files_per_batch``, or in one
    batch if that is unset. A batch is marked as processed only after the caller's loop body
    completes, so it is redelivered after a crash.
    """
    spark = warehouse.spark
    applied_table = warehouse.table(layout.APPLIED_FILES)
    listings = [
        zone.listing(spark).withColumn("zone", F.lit(i)) for i, zone in enumerate(zones)
    ]
    landed_df = reduce(DataFrame.union, listings).withColumn("job", F.lit(job_name))
    # Collects one row per new file, less than Spark itself holds on the driver to plan a scan.
    new_files = landed_df.join(
        applied_table.read(), list(applied_table.spec.key), "left_anti"
    ).toArrow()
    new_files = new_files.sort_by([("modified_at", "ascending"), ("path", "ascending")])
    batch_size = zones[0].files_per_batch or max(len(new_files), 1)
    for batch in (
        new_files.slice(start, batch_size)
        for start in range(0, len(new_files), batch_size)
    ):
        zone_paths = list(zip(batch["zone"].to_pylist(), batch["path"].to_pylist()))
        yield [
            replace(
                zone,
                files=tuple(
                    path for file_zone, path in zone_paths if file_zone == zone_index
                ),
            )
            for zone_index, zone in enumerate(zones)
        ]
        applied_table.catch_up()
        applied_table.append(spark.createDataFrame(batch))


def read_landed(warehouse: Warehouse, zone: LandingZone, schema: str) -> DataFrame:
    """Read a landing zone, quarantining any corrupt records."""
    return quarantine_corrupt_records(
        warehouse, zone.read(warehouse.spark, schema, keep_torn=True)
    )


def quarantine_corrupt_records(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Quarantine corrupt JSON records and return the valid rows, parsing the input only once."""
    if "torn_line" not in df.columns:
        return df
    df = checkpointed(df)
    corrupt_df = df.filter("torn_line IS NOT NULL")
    if corrupt_df.count():
        masked_df = corrupt_df.select(
            "file", mask_access_keys("torn_line", any_case=True).alias("line")
        )
        warehouse.table(layout.CORRUPT_RECORDS).append_new(masked_df.distinct())
    return drop_corrupt_records(df)


def drop_corrupt_records(df: DataFrame) -> DataFrame:
    """Drop corrupt records and the columns that track them, if the read retained them."""
    if "torn_line" not in df.columns:
        return df
    return df.filter("torn_line IS NULL").drop("torn_line", "file")
