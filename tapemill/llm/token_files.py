"""Read and write token ids as binary shard files compressed with Simple-8b.

A token folder contains ``shards/*.s8b`` and a Parquet ``manifest`` listing each shard with its
starting token offset. Every task attempt writes to unique file names and only successful attempts
are recorded in the manifest, so a lost executor leaves at most orphaned files that are never read.

Shard layout (little-endian): the header, the document ids and lengths (8 bytes each), two 4-byte
offsets per block plus two end offsets, the 8-byte words, and the escape values.
"""

import struct
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill.llm.batches import (
    rebatch_by_bytes,
    binary_array,
    sizes_to_bounds,
    chunk_ranges,
    sanitize_text,
)
from tapemill.llm.encoding import BATCH_BYTES, Encoder, encoder_of, broadcast_tokenizer
from tapemill.llm.offsets import with_offset
from tapemill.llm.simple8b import PackedIds, pack, unpack
from tapemill.sources.files import FileSystem
from tapemill.sources.scratch import checkpointed

SHARD_TEXT_BYTES = 8 * 2**20

_MAGIC = b"S8B1"
# Magic, bytes per escape, then counts of documents, null doc ids, offset rows, words and escapes.
_HEADER_FORMAT = "<4sI5Q"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_SHARDS_SCHEMA = "file string, first_doc_id long, turn long, n_docs long, n_tokens long"
_IDS_PER_BATCH = 2**19
_SORTED_TEXT_CHARS = 32


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id`` and write the ids in ``doc_id`` order.

    ``folder`` must not already contain a manifest, and must be on shared storage accessible to both
    Spark and Arrow. ``tokenizer_path`` points to a vocabulary file. The texts are shuffled once,
    using range partitioning.

    All rows are written, including duplicates, with null ids first. Rows sharing an id are sorted
    by text prefix and then by text hash, and a skewed id is spread across tasks. A null or empty
    text produces only the end id, and a very long text gets its own shard. Other columns are
    ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    hadoop_fs = FileSystem(spark, folder)
    if hadoop_fs.exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    hadoop_fs.make_folder(f"{folder}/shards")
    shards_uri = hadoop_fs.qualified(f"{folder}/shards")
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, path = _resolve_filesystem(shards_uri)
        for shard_index, batch in enumerate(
            rebatch_by_bytes(batches, shard_text_bytes)
        ):
            ids, lengths = _encode_with_eos(encoder_of(tokenizer_bc), batch, end_id)
            first_doc_id = batch["doc_id"][:1]
            name = f"{first_doc_id[0].as_py() or 0:020d}-{shard_index:05d}-{uuid4().hex}.s8b"
            with arrow_fs.open_output_stream(f"{path}/{name}") as file:
                _write_shard(file, batch["doc_id"], lengths, pack(ids))
            entry = {"file": [name], "first_doc_id": first_doc_id}
            stats = {
                "turn": [shard_index],
                "n_docs": [len(batch)],
                "n_tokens": [len(ids)],
            }
            yield pa.record_batch(entry | stats)

    sort_keys = [
        "doc_id",
        F.substring("text", 1, _SORTED_TEXT_CHARS),
        F.xxhash64("text"),
    ]
    # The source partition id breaks ties, so identical rows can be split across range partitions.
    sorted_docs = (
        docs.select(
            F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("origin")
        )
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
    )
    shards = sorted_docs.select("doc_id", sanitize_text()).mapInArrow(
        write_shards, _SHARDS_SCHEMA
    )
    shards = checkpointed(shards.withColumn("range", F.spark_partition_id()))
    manifest = with_offset(shards, ["range", "turn"], F.col("n_tokens"))
    columns = [
        "file",
        "first_doc_id",
        "n_docs",
        "n_tokens",
        F.col("offset").alias("start"),
    ]
    manifest.select(*columns).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers, including the end id.
    """
    shards_uri = FileSystem(spark, folder).qualified(f"{folder}/shards")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, path = _resolve_filesystem(shards_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with arrow_fs.open_input_file(f"{path}/{entry['file']}") as file:
                doc_ids, lengths, packed = parse_shard(file.read())
            bounds = sizes_to_bounds(lengths)
            for start, stop in chunk_ranges(bounds, _IDS_PER_BATCH):
                ids = unpack(packed, bounds[start], bounds[stop]).astype(
                    "<u4", copy=False
                )
                ids = binary_array(ids, 4 * (bounds[start : stop + 1] - bounds[start]))
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start:stop],
                        "start": entry["start"] + bounds[start:stop],
                        "n_tokens": lengths[start:stop],
                        "ids": ids.cast(pa.binary()),
                    }
                )

    manifest = spark.read.schema("file string, start long").parquet(
        f"{folder}/manifest"
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return manifest.repartition(num_partitions).mapInArrow(read_shards, schema)


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``read_token_files`` rows with ``ids`` replaced by its checksum, ``ids_crc32``."""
    return (
        read_token_files(spark, folder)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def parse_shard(content: bytes) -> tuple[pa.Array, np.ndarray, PackedIds]:
    """Parse a shard into document ids, document lengths and packed token ids, without copying."""
    header = struct.unpack_from(_HEADER_FORMAT, content)
    magic, escape_bytes, n_docs, n_null_ids, n_offset_rows, n_words, n_escapes = header
    ends = np.cumsum(
        [
            8 * n_docs,
            8 * n_docs,
            8 * n_offset_rows,
            8 * n_words,
            escape_bytes * n_escapes,
        ]
    )
    if magic != _MAGIC or len(content) != _HEADER_BYTES + ends[-1]:
        raise ValueError("not a whole token shard")
    parts = np.split(np.frombuffer(content, np.uint8, offset=_HEADER_BYTES), ends[:-1])
    dtypes = ["<i8", "<i8", "<u4", "<u8", f"<u{escape_bytes}"]
    doc_ids, lengths, offsets, *encoded = (
        part.view(dtype) for part, dtype in zip(parts, dtypes)
    )
    doc_ids = pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids)
    return doc_ids, lengths, PackedIds(offsets.reshape(-1, 2), *encoded)


def _write_shard(
    file: pa.NativeFile, doc_ids: pa.Array, lengths: np.ndarray, packed: PackedIds
) -> None:
    counts = (len(doc_ids), doc_ids.null_count, *map(len, packed))
    file.write(struct.pack(_HEADER_FORMAT, _MAGIC, packed.escapes.itemsize, *counts))
    for part in (
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        lengths.astype("<i8"),
        *packed,
    ):
        file.write(part.tobytes())


def _encode_with_eos(
    encoder: Encoder, docs: pa.RecordBatch, end_id: int
) -> tuple[np.ndarray, ...]:
    chunks = []
    for batch in rebatch_by_bytes([docs], BATCH_BYTES):
        ids, lengths = encoder.ids(batch["text"])
        chunks.append((np.insert(ids, np.cumsum(lengths), end_id), lengths + 1))
    return tuple(map(np.concatenate, zip(*chunks)))


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
