"""Readers and writers for landing zones, where the fetcher stores requests and provider responses."""

import re
from dataclasses import dataclass, replace
from itertools import filterfalse

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tapemill import feeds, schemas
from tapemill.sources.dataset import empty_dataframe
from tapemill.sources.files import FileSystem

# Spark's default format would drop microseconds.
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
}

FORMAT_OPTIONS = {
    "parquet": {},
    "json": {**_JSON_TIMESTAMP_OPTIONS, "mode": "FAILFAST"},
}
_PERMISSIVE_JSON_OPTIONS = {
    **_JSON_TIMESTAMP_OPTIONS,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "torn_line",
}


@dataclass(frozen=True)
class LandingZone:
    """Parquet or JSON Lines files under a path, optionally restricted to specific ``files``.

    ``files_per_batch`` limits the batch size when a job processes a backlog.
    """

    path: str
    file_format: str = "parquet"
    files_per_batch: int | None = None
    files: tuple[str, ...] | None = None

    def read(
        self, spark: SparkSession, schema: str, keep_torn: bool = False
    ) -> DataFrame:
        """Read the landed files with an explicit schema.

        A corrupt JSON record fails the job by default. With ``keep_torn``, its raw text is
        retained in ``torn_line``, and every row includes its source ``file``.
        """
        if self.files == ():
            return empty_dataframe(spark, schema)
        reader, paths = spark.read, self.path
        if self.files:
            paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", file) for file in self.files]
            if FileSystem(spark, self.path).is_folder(self.path):
                reader = reader.option("basePath", self.path)
        return self._load(reader, paths, schema, keep_torn)

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        """Stream files recursively from the path, retaining corrupt records."""
        reader = spark.readStream.option("recursiveFileLookup", True)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return self._load(reader, self.path, schema, keep_torn=True)

    def listing(self, spark: SparkSession) -> DataFrame:
        """List each landed file's ``path``, ``length`` and ``modified_at`` without opening it."""
        files_df = spark.read.load(self.path, "binaryFile")
        files_df = files_df.coalesce(spark.sparkContext.defaultParallelism)
        return files_df.selectExpr("path", "length", "modificationTime AS modified_at")

    def _load(
        self,
        reader: DataFrameReader | DataStreamReader,
        paths: str | list[str],
        schema: str,
        keep_torn: bool,
    ) -> DataFrame:
        parsed_schema = StructType.fromDDL(schema)
        options = FORMAT_OPTIONS[self.file_format]
        if not keep_torn or self.file_format != "json":
            return reader.load(
                paths, self.file_format, parsed_schema, **options
            ).select(parsed_schema.names)
        raw_df = reader.load(
            paths, "json", f"{schema}, torn_line string", **_PERMISSIVE_JSON_OPTIONS
        )
        return raw_df.selectExpr(
            *parsed_schema.names, "torn_line", "_metadata.file_path AS file"
        )


def write_json_lines(
    rows: DataFrame, path: str, folders_by: str | None = None, append: bool = False
) -> None:
    """Write rows losslessly as JSON Lines. Fail if the path exists, unless ``append`` is set."""
    mode = "append" if append else "errorifexists"
    rows.write.save(path, "json", mode, folders_by, **_JSON_TIMESTAMP_OPTIONS)


def land_responses(responses: DataFrame, path: str) -> None:
    """Append responses as JSON Lines, partitioned by feed to enable partition pruning."""
    data_type = F.col("data_type")
    feed = F.when(data_type.isin(*feeds.DATA_TYPES), data_type).otherwise("unknown")
    write_json_lines(
        responses.withColumn("feed", feed), path, folders_by="feed", append=True
    )


def filter_feed_files(responses: LandingZone, feed: feeds.Feed) -> LandingZone:
    """Return a copy of the zone whose file list excludes other feeds' partitions."""
    other_feed_pattern = re.compile(f"/feed=(?!{feed.data_type}/)[^/]*/[^/]*$")
    return replace(
        responses, files=tuple(filterfalse(other_feed_pattern.search, responses.files))
    )


def read_feed(spark: SparkSession, path: str, feed: feeds.Feed) -> DataFrame:
    """Read one feed's responses from JSON Lines, whether or not they are partitioned by feed."""
    landed_df = LandingZone(path, "json").read(
        spark, f"{schemas.PROVIDER_RESPONSES}, feed string"
    )
    partition_filter = F.col("feed").isNull() | (F.col("feed") == feed.data_type)
    return landed_df.filter(
        partition_filter & (F.col("data_type") == feed.data_type)
    ).drop("feed")


def read_intraday(
    spark: SparkSession, path: str, interval: str = feeds.DEFAULT_INTERVAL
) -> DataFrame:
    """Read landed intraday responses for one bar interval."""
    return read_feed(spark, path, feeds.INTRADAY).filter(
        F.col("bar_interval") == interval
    )


def read_crypto(
    spark: SparkSession, path: str, market: str = feeds.DEFAULT_MARKET
) -> DataFrame:
    """Read landed daily crypto responses for one quote currency."""
    return read_feed(spark, path, feeds.CRYPTO).filter(F.col("market") == market)


def read_overview(spark: SparkSession, path: str) -> DataFrame:
    """Read landed company overview responses."""
    return read_feed(spark, path, feeds.OVERVIEW)
