"""Batch encoding with a pretrained tokenizer, caching the token ids of frequent text pieces."""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from tapemill.llm.batches import (
    binary_array,
    sizes_to_bounds,
    byte_class,
    flatten_utf8,
    in_class,
    chunk_ranges,
    ranges,
)

BATCH_BYTES = 2**20
MAX_TOKENIZER_BYTES = 64 * 2**20

_REMEMBERED_BYTES = 2 * 2**20
_PIECES_PER_INPUT = 64
_INPUTS_PER_CALL = 256
_WHITESPACE_OR_PUNCTUATION = byte_class(rb"[ \t\r\n.,]")
_LETTER = byte_class(rb"[A-Za-z]")
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = byte_class(rb"[\x80\x81\x9a\xa0\xc2]")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file to the executors."""
    file = Path(path)
    if file.suffix not in (".json", ".model"):
        raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
    if file.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    return spark.sparkContext.broadcast(
        {"suffix": file.suffix, "content": file.read_bytes()}
    )


def encoder_of(shipped: Broadcast) -> "Encoder":
    """Return this worker's encoder, cached in the broadcast value for reuse across tasks."""
    payload = shipped.value
    if "encoder" not in payload:
        payload["encoder"] = Encoder(payload["suffix"], payload["content"])
    return payload["encoder"]


class Encoder:
    """Produces the same ids as the tokenizer, without added special tokens, truncation or padding.

    Byte-level BPE never merges across the point where whitespace follows non-whitespace, or where
    a period or comma follows a letter. Texts are split at these safe boundaries. Frequent pieces
    are cached across batches, and only cache misses are sent to the tokenizer. Other tokenizers
    have no known safe boundaries, so each text is treated as a single piece.
    """

    def __init__(self, suffix: str, content: bytes):
        if suffix == ".model":
            self._library = SentencePieceProcessor(model_proto=content)
            self._token_bytes = None
        else:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._library = Tokenizer.from_buffer(content)
            self._library.no_truncation()
            self._library.no_padding()
            self._token_bytes = _token_bytes(self._library)
        # Cache state: the pieces, their flattened token ids, token counts and usage counts.
        self._pieces = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, np.uint32)
        self._sizes = self._uses = np.zeros(0, np.int64)

    def lengths(self, texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> np.ndarray:
        """Return the token count of each text."""
        return sum(counts for counts, _ in self._encoded_runs(texts, batch_bytes))

    def ids(
        self, texts: pa.Array, batch_bytes: int = BATCH_BYTES
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the token count of each text."""
        id_chunks, lengths = [], 0
        for counts, cache_indices in self._encoded_runs(texts, batch_bytes):
            id_chunks.append(self._ids_of(cache_indices))
            lengths += counts
        return np.concatenate(id_chunks), lengths

    def _encoded_runs(
        self, texts: pa.Array, batch_bytes: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield per-text token counts and piece cache indices for each ``batch_bytes`` chunk."""
        data, text_bounds = flatten_utf8(texts)
        is_boundary = self._safe_boundaries(data)
        is_boundary[text_bounds] = True
        piece_bounds = np.append(np.flatnonzero(is_boundary), len(data))
        first_pieces = np.searchsorted(piece_bounds, text_bounds)
        for start, stop in chunk_ranges(piece_bounds, batch_bytes):
            indices = self._look_up(binary_array(data, piece_bounds[start : stop + 1]))
            offsets = sizes_to_bounds(self._sizes[indices])[
                first_pieces.clip(start, stop) - start
            ]
            yield np.diff(offsets), indices

    def _look_up(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, encoding and caching any misses."""
        if self._pieces.total_values_length > _REMEMBERED_BYTES:
            self._forget_rare_pieces()
        n_cached = len(self._pieces)
        combined = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        ids, sizes = self._encode(combined.dictionary[n_cached:])
        cache_indices = combined.indices[n_cached:].to_numpy().astype(np.intp)
        use_counts = np.bincount(cache_indices, minlength=n_cached)
        use_counts[:n_cached] += self._uses
        self._pieces, self._uses = combined.dictionary, use_counts
        self._ids, self._sizes = np.append(self._ids, ids), np.append(
            self._sizes, sizes
        )
        return cache_indices

    def _forget_rare_pieces(self) -> None:
        by_frequency = np.argsort(
            -self._uses.clip(max=2**15 - 1).astype(np.int16), kind="stable"
        )
        lengths = np.diff(flatten_utf8(self._pieces)[1])[by_frequency]
        retained = by_frequency[np.cumsum(lengths) <= _REMEMBERED_BYTES // 2]
        self._ids, self._pieces = self._ids_of(retained), self._pieces.take(retained)
        self._sizes, self._uses = self._sizes[retained], self._uses[retained]

    def _ids_of(self, indices: np.ndarray) -> np.ndarray:
        return self._ids[
            ranges(sizes_to_bounds(self._sizes)[indices], self._sizes[indices])
        ]

    def _encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of the pieces and the token count of each piece.

        The tokenizer is slow on tiny inputs, so pieces are concatenated wherever that leaves a safe
        boundary between them. The ids are then mapped back to pieces by each token's byte length.
        """
        data, bounds = flatten_utf8(pieces)
        is_joined = self._safe_boundaries(data)[bounds]
        is_joined[::_PIECES_PER_INPUT] = False
        inputs = (
            binary_array(data, bounds[~is_joined]).cast(pa.large_string()).to_pylist()
        )
        encoded = list(self._call_library(inputs))
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        if self._token_bytes is None:
            return ids, np.fromiter(map(len, encoded), np.int64)
        return ids, np.diff(
            np.searchsorted(sizes_to_bounds(self._token_bytes[ids]), bounds)
        )

    def _call_library(self, texts: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(texts), _INPUTS_PER_CALL):
            batch = texts[start : start + _INPUTS_PER_CALL]
            if isinstance(self._library, Tokenizer):
                results = self._library.encode_batch_fast(
                    batch, add_special_tokens=False
                )
                yield from (result.ids for result in results)
            else:
                yield from self._library.encode(batch, num_threads=1)

    def _safe_boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points: one entry before each byte and one after the last."""
        is_safe = np.zeros(len(data) + 1, bool)
        if self._token_bytes is not None:
            offsets = np.flatnonzero(in_class(data, _WHITESPACE_OR_PUNCTUATION)[2:]) + 2
            previous = data[offsets - 1]
            unicode_space = (previous >= 0x80) & in_class(
                data[offsets - 2], _UNICODE_SPACE_BYTES
            )
            ends_word = (data[offsets] <= 0x20) & (previous > 0x20) & ~unicode_space
            is_safe[offsets] = ends_word | in_class(previous, _LETTER)
        return is_safe


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length for plain byte-level BPE with safe boundaries, else None."""
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    vocabulary = tokenizer.get_vocab()
    added = tokenizer.get_added_tokens_decoder()
    is_plain_bpe = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and vocabulary.keys() >= set(pre_tokenizer.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word
            for token in added.values()
        )
        and not any(set(token.content) & set(" \t\r\n.,") for token in added.values())
    )
    if not is_plain_bpe:
        return None
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    sizes[list(added)] = [len(token.content.encode()) for token in added.values()]
    return sizes
