"""Exact token counts, computed by batch encoding in an Arrow UDF that returns only lengths."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.llm.batches import rebatch_by_bytes, sanitize_text
from tapemill.llm.encoding import BATCH_BYTES, encoder_of, broadcast_tokenizer


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each full ``text``, without a shuffle.

    ``tokenizer_path`` points to a vocabulary file. Batches are sized by ``batch_bytes`` rather than
    by row count, and longer texts are split at token boundaries.

    All rows are preserved, including duplicates, regardless of their other columns. Null or empty
    text has counts of 0. Existing columns with the output names are overwritten. Empty input
    produces empty output.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    @F.arrow_udf("long")
    def count_tokens(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            batches = rebatch_by_bytes([pa.record_batch({"text": texts})], batch_bytes)
            counts = [
                encoder_of(tokenizer_bc).lengths(batch["text"], batch_bytes)
                for batch in batches
            ]
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": count_tokens(sanitize_text())}
    )
