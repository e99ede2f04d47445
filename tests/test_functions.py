"""Unit tests for column functions using hand-picked inputs."""

from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction
from random import Random

from pyspark.sql import functions as F

from tapemill.functions import columns, documents, numbers, times
from tests.rows import price


def assert_function_results(
    spark, column_fn, cases: dict, input_type: str = "string"
) -> None:
    df = spark.createDataFrame(
        [(value,) for value in cases], f"value {input_type}"
    ).coalesce(1)
    results = df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()
    assert dict(zip(cases, results)) == cases


def test_json_validation_requires_single_standard_value(spark):
    valid = [
        "{}",
        ' {"a": 1}\r\n',
        "[]",
        "null",
        '"text"',
        "-1.5e3",
        '{"a": 1, "a": 2}',
    ]
    # Synthetic, intentionally malformed inputs.
    invalid = [
        None,
        "",
        " ",
        "{",
        '{"a": 1} x',
        "{}{}",
        "1, 2",
        "[1]]",
        "1], [2",
        "{'a': 1}",
    ]
    invalid += [
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": 01}',
        '"line\nbreak"',
        '{},{"_seal":"0"}]',
    ]
    assert_function_results(
        spark,
        documents.is_json,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )
    object_cases = {
        text: text in valid and text.strip().startswith("{") for text in valid + invalid
    }
    assert_function_results(
        spark, lambda text: documents.parse_members(text).isNotNull(), object_cases
    )
    assert_function_results(
        spark, lambda text: documents.parse_object(text).isNotNull(), object_cases
    )


def test_invalid_series_entry_does_not_affect_other_entries(spark):
    cases = {
        '{"s": {"a": {"x": 1}, "b": "halted", "c": {"X": 2}}}': [
            ("a", {"x": "1"}),
            ("b", None),
            ("c", {"x": None}),
        ],
        '{"\\u0073": {"a": [], "b": {"x": "2"}}}': [("a", None), ("b", {"x": "2"})],
        '{"s": {}}': [],
        '{"s": null}': None,
        '{"S": {"a": {}}}': None,
        '[{"s": {"a": {}}}]': None,
    }
    assert_function_results(
        spark, lambda text: documents.parse_series(text, "s", ["x"]), cases
    )


def test_json_types(spark):
    cases = {
        '"1"': "string",
        "1e999": "number",
        "2": "number",
        "true": "boolean",
        "null": "null",
    }
    cases |= {"{}": "object", "[]": "array", '[{"a": 1}]': "array"}
    assert_function_results(
        spark, lambda text: documents.json_type(F.parse_json(text)), cases
    )


def test_to_price_rounds_half_away_from_zero_and_rejects_invalid_input(spark):
    numeric = {
        "10.00005": "10.0001",
        "-10.00005": "-10.0001",
        " +1.5e2 ": "150",
        ".5": "0.5",
    }
    numeric |= {
        "0e50": "0",
        "1e-99999999": "0",
        "99999999999999.9999": "99999999999999.9999",
    }
    rejected = [
        "99999999999999.99995",
        "1e99999999999",
        "abc",
        "",
        ".",
        "NaN",
        "1,204.50",
        "1\n",
    ]
    cases = {text: price(value) for text, value in numeric.items()} | dict.fromkeys(
        rejected
    )
    assert_function_results(spark, numbers.to_price, cases)


def test_to_volume_rounds_to_int64_and_rejects_overflow(spark):
    cases = {
        "12.5": 13,
        "-12.5": -13,
        "1e3": 1000,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    }
    assert_function_results(spark, numbers.to_volume, cases | {str(-(2**63)): -(2**63)})


def test_to_double_accepts_only_finite_decimal_strings(spark):
    rejected = ["None", "-", "NaN", "Infinity", "1e400", "1.5d", "0x1p3", "\t1"]
    assert_function_results(
        spark, numbers.to_double, {" -2.5E-1 ": -0.25} | dict.fromkeys(rejected)
    )


def test_vwap_matches_exact_quotient_without_double_rounding(spark):
    rng = Random(1)
    pairs = [
        (Decimal("100004.9999"), 100_000),
        (Decimal("-0.0001"), 2),
        (Decimal("0.0003"), -2),
    ]
    for digits in [*range(1, 19)] * 10:
        volume = rng.randint(1, 10**digits) * rng.choice([1, -1])
        near_tie_turnover = volume * (
            2 * rng.randint(0, 10**8) + 1
        ) // 2 + rng.randint(-1, 1)
        pairs.append((Decimal(near_tie_turnover).scaleb(-4), volume))

    def compute_expected_vwap(turnover: Decimal, volume: int) -> Decimal:
        ticks = Fraction(turnover) * 10_000 / volume
        return Decimal(int(ticks + Fraction(1 if ticks > 0 else -1, 2))).scaleb(-4)

    cases = {pair: compute_expected_vwap(*pair) for pair in pairs} | {
        (Decimal(1), 0): None,
        (None, 1): None,
    }
    assert cases[pairs[0]] == 1
    pair_type = "struct<turnover: decimal(38,4), volume: bigint>"
    assert_function_results(
        spark,
        lambda pair: numbers.vwap(pair["turnover"], pair["volume"]),
        cases,
        pair_type,
    )


def test_parse_bar_time_requires_valid_timestamp_in_exact_format(spark):
    rejected = [
        "2026-02-30 10:00:00",
        "2026-03-16T10:00:00",
        "2026-03-16",
        "0000-01-01 00:00:00",
    ]
    rejected += ["2026-03-16 10:00:00\n", " 2026-03-16 10:00:00", "2026-03-16 23:59:60"]
    cases = {"2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30)} | dict.fromkeys(
        rejected
    )
    assert_function_results(spark, times.parse_bar_time, cases)


def test_timestamps_convert_to_utc_dates_and_iso_strings(spark):
    midnight = datetime(2026, 3, 8, tzinfo=UTC)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 120000, tzinfo=UTC)
    date_cases = {midnight: date(2026, 3, 8), pre_epoch: date(1969, 12, 31)}
    assert_function_results(spark, times.utc_date, date_cases, "timestamp")
    iso_cases = {midnight: midnight.isoformat(), pre_epoch: pre_epoch.isoformat()}
    assert_function_results(spark, times.iso_text, iso_cases, "timestamp")


def test_access_keys_are_masked(spark):
    # These access keys are dummy values.
    cases = {
        "q?apikey=made-up&x=1 'apikey=two'": "q?apikey=***&x=1 'apikey=***'",
        "apikey=é still\napikey=": "apikey=***\napikey=***",
        "APIKEY=other": "APIKEY=other",
        None: None,
    }
    assert_function_results(spark, columns.mask_access_keys, cases)
