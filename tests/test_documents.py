"""Fuzz the JSON readers against Python's parser using random documents and corrupted copies.

All documents and corruptions are synthetic.
"""

import json
from random import Random

import pytest
from pyspark.sql import functions as F

from tapemill.functions import documents

KEYS = ["s", "x", "Note", "", "é\n", "_seal"]
SCALARS = [None, True, 0, -12, "", "7", 'a "b"', "{}", "𝔸"]
NOT_JSON = object()


def random_value(rng: Random, depth: int):
    kind = rng.random() if depth else 1
    if kind < 0.7:
        return {
            key: random_value(rng, depth - 1)
            for key in rng.sample(KEYS, rng.randint(0, 4))
        }
    if kind < 0.8:
        return [random_value(rng, depth - 1) for _ in range(rng.randint(0, 2))]
    return rng.choice(SCALARS)


def corrupt_text(rng: Random, text: str) -> str:
    start = rng.choice([0, len(text), rng.randint(0, len(text))])
    end = start + rng.choice([0, 1, 7, len(text)])
    return text[:start] + rng.choice(["", *"{}[],:' \n", ",{}", "/**/"]) + text[end:]


def try_parse_json(text: str):
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return NOT_JSON


@pytest.fixture(scope="module")
def read(spark):
    """Return a helper that pairs each text's Python-parsed value with a column function's result."""
    rng = Random(11)
    texts = [json.dumps(random_value(rng, 4), ensure_ascii=False) for _ in range(1500)]
    texts += [corrupt_text(rng, text) for text in texts]
    df = spark.createDataFrame([(text,) for text in texts], "text string")

    def evaluate(column_fn):
        table = df.select("text", column_fn(F.col("text")).alias("result")).toArrow()
        return [
            (try_parse_json(row["text"]), row["result"]) for row in table.to_pylist()
        ]

    return evaluate


def test_is_json_matches_python_parser(read):
    for value, is_json in read(documents.is_json):
        assert is_json == (value is not NOT_JSON)


def test_object_keys_match_python_parser(read):
    for reader in (
        documents.object_keys,
        lambda text: F.map_keys(documents.parse_object(text)),
    ):
        for value, keys in read(reader):
            assert keys == (list(value) if isinstance(value, dict) else None)


def test_parse_members_finds_key_regardless_of_value(read):
    for value, found in read(
        lambda text: documents.parse_members(text, ["Note"]).Note.isNotNull()
    ):
        assert found == (isinstance(value, dict) and "Note" in value)


@pytest.mark.parametrize("field_keys", [[], ["x"]])
def test_parse_series_matches_python_parser(read, field_keys):
    def serialize_field(field):
        compact_json = json.dumps(field, separators=(",", ":"), ensure_ascii=False)
        return field if field is None or isinstance(field, str) else compact_json

    def normalize_entry(entry):
        """Serialize fields, reducing nested values to their opening bracket as key order may vary."""
        if not isinstance(entry, dict):
            return None
        texts = [serialize_field(entry.get(key)) for key in field_keys]
        return [text[0] if text and text[0] in "{[" else text for text in texts]

    for value, series in read(
        lambda text: documents.parse_series(text, "s", field_keys)
    ):
        if isinstance(value, dict) and isinstance(value.get("s"), dict):
            expected = {
                key: normalize_entry(entry) for key, entry in value["s"].items()
            }
            assert {key: normalize_entry(entry) for key, entry in series} == expected
        else:
            assert series is None
