"""Compare token counts and token files with tokenizer library output on unsplit texts."""

import zlib
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tapemill.llm import encoding, simple8b
from tapemill.llm.encoding import Encoder, resolve_tokenizer_path
from tapemill.llm.token_counts import with_token_counts
from tapemill.llm.token_files import (
    parse_shard,
    read_token_files,
    token_checksums,
    write_token_files,
)
from tests.compare import assert_rows_equal
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

BYTE_BPE_FILE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 ᠎    　﻿.,'!1aZéà中𝔸…\x00",
    *["  ", " ", " the", "'s", "'ll", "<|endoftext|>", "<|", "..."],
]


@pytest.mark.parametrize(
    "name", [BYTE_BPE_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_splitting_concatenation_and_cache_eviction_preserve_token_ids(
    name, monkeypatch
):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 3000)
    rng = Random(3)
    tokenizer_path = Path(resolve_tokenizer_path(name))
    encode = plain.tokenizer(name)
    encoder = Encoder(tokenizer_path.suffix, tokenizer_path.read_bytes())
    for batch_bytes, n_texts in [(50, 200), (4000, 2000), (10**6, 3000), (10, 0)]:
        texts = [
            "",
            *(
                "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 12)))
                for _ in range(n_texts)
            ),
        ]
        expected = list(map(encode, texts))
        token_ids, lengths = encoder.ids(pa.array(texts), batch_bytes)
        assert token_ids.tolist() == [token for ids in expected for token in ids]
        assert (
            list(lengths)
            == list(encoder.lengths(pa.array(texts)))
            == list(map(len, expected))
        )


def test_token_counts_for_edge_case_and_very_long_texts(spark):
    encode = plain.tokenizer(BYTE_BPE_FILE)
    long_text = generate_text(Random(4), 60_000, "de")
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, "ab" * 20_000]),
        (None, "twice"),
        (None, "twice"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "n_tokens n_bytes")
    counts_df = with_token_counts(
        docs, resolve_tokenizer_path(BYTE_BPE_FILE), batch_bytes=10_000
    )
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    assert_rows_equal(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)
    assert_rows_equal(
        with_token_counts(documents(spark, []), resolve_tokenizer_path(BYTE_BPE_FILE)),
        [],
    )


def test_simple8b_round_trips_random_ranges_and_all_selectors():
    rng, selectors = np.random.default_rng(5), set()
    for bits in range(33):
        size = rng.choice(
            [1, simple8b.BLOCK_SIZE, 5000, 300_000 if bits == 9 else 3000]
        )
        ids = rng.integers(0, 2**bits, size).astype(np.uint32)
        ids[rng.random(size) < rng.choice([0, 0.005, 0.2])] = rng.choice(
            [50_256, 2**32 - 1]
        )
        packed, (start, stop) = simple8b.pack(ids), sorted(rng.integers(0, size + 1, 2))
        assert np.array_equal(simple8b.unpack(packed, 0, size), ids)
        assert np.array_equal(simple8b.unpack(packed, start, stop), ids[start:stop])
    for count, width in zip(simple8b.SELECTOR_COUNTS, simple8b.SELECTOR_BIT_WIDTHS):
        ids = np.array(
            [min(max(2**width - 2, 0), 2**31)] * count + [2**32 - 1] * 2, np.uint32
        )
        packed = simple8b.pack(ids)
        assert np.array_equal(simple8b.unpack(packed, 0, len(ids)), ids)
        selectors.add(int(packed.words[0]) >> 60)
    assert selectors == set(range(16))


def test_simple8b_escapes_single_large_id_instead_of_increasing_bit_width():
    packed = simple8b.pack(np.array([9] * 7 + [50_000] + [9] * 22, np.uint32))
    assert (hex(packed.words[0]), packed.escapes.tolist()) == (
        "0x59999999f9999999",
        [50_000],
    )


def test_token_files_round_trip_in_order_and_ignore_orphaned_shards(
    uncoalesced, tmp_path
):
    rng = Random(6)
    encode = plain.tokenizer(BYTE_BPE_FILE)
    output_dir = str(tmp_path / "token files")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *(generate_text(rng, rng.randrange(300)) for _ in range(80)),
    ]
    rows = [
        (None, "a"),
        (None, "b"),
        (-9, "same"),
        (-9, "same"),
        (-9, "z"),
        *enumerate(texts, -3),
    ]
    docs = with_conflicting_columns(
        documents(uncoalesced, rng.sample(rows, len(rows))), "start file n_tokens"
    )
    write_token_files(
        docs,
        output_dir,
        resolve_tokenizer_path(BYTE_BPE_FILE),
        end_id=7,
        shard_text_bytes=4000,
    )

    shards = list(Path(output_dir).glob("shards/*.s8b"))
    assert len(shards) > 16
    # Simulate the partial shard a task leaves behind when its executor is lost mid-write.
    shards[0].with_name("stray.s8b").write_bytes(
        truncated := shards[0].read_bytes()[:-1]
    )
    with pytest.raises(ValueError, match="whole"):
        parse_shard(truncated)

    token_ids = [np.array(encode(text or "") + [7], "<u4") for _, text in rows]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], offset, len(ids), ids.tobytes())
        for row, offset, ids in zip(rows, offsets, token_ids)
    ]
    assert_rows_equal(read_token_files(uncoalesced, output_dir), expected)
    checksums = [(*row[:3], zlib.crc32(row[3])) for row in expected]
    assert_rows_equal(token_checksums(uncoalesced, output_dir), checksums)
    with pytest.raises(FileExistsError):
        write_token_files(docs, output_dir, resolve_tokenizer_path(BYTE_BPE_FILE))


def test_skewed_doc_id_is_spread_across_write_tasks(uncoalesced, tmp_path):
    range_df = uncoalesced.range(900, numPartitions=9)
    docs = range_df.selectExpr("if(id % 3 = 0, id, 450) AS doc_id", "'word' AS text")
    write_token_files(docs, str(tmp_path), resolve_tokenizer_path("byte_bpe_50k.json"))
    manifest = uncoalesced.read.parquet(str(tmp_path / "manifest"))
    assert manifest.selectExpr("max(n_docs)").first()[0] <= 200
    doc_ids = sorted(row.doc_id for row in docs.collect())
    written_df = read_token_files(uncoalesced, str(tmp_path)).select("doc_id", "start")
    assert_rows_equal(written_df, zip(doc_ids, range(0, 1800, 2)))
