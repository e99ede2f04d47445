"""Readers for a dataset: a directory with one ``NAME.parquet`` file or directory per input table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill import schemas
from tapemill.feeds import FEEDS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a dataset."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.BY_TABLE[name]).parquet(table_path(data_dir, name))


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, repartitioning it if needed to parallelize JSON parsing."""
    return repartition_small_scan(read_table(spark, data_dir, name))


def read_bronze(
    spark: SparkSession, data_dir: str, for_parsing: bool = False
) -> DataFrame:
    """Read and union the three bronze tables, adding a ``table_name`` column."""
    reader = read_for_parsing if for_parsing else read_table
    table_names = [feed.bronze_table for feed in FEEDS]
    return union_with_table_name(
        {name: reader(spark, data_dir, name) for name in table_names}
    )


def union_with_table_name(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables that have the same columns, labelling each row with its ``table_name``."""
    labelled_dfs = [
        df.withColumn("table_name", F.lit(name)) for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


def count_scan_partitions(df: DataFrame) -> int:
    """Return the number of partitions (read tasks) in a file scan."""
    return df.rdd.getNumPartitions()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan that would leave at least half of the cores idle.

    JSON compresses about 20x, so even a small scan can be expensive to parse. A scan that already
    has enough input splits is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * count_scan_partitions(df) <= parallelism
        else df
    )
