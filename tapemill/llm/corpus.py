"""Corpus table reader and corpus preparation settings."""

from pyspark.sql import DataFrame, SparkSession

from tapemill.sources.dataset import table_path

TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
SOURCE_WEIGHTS = (1, 2, 3)


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table: ``documents``, ``pages``, ``benchmark`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, name))
