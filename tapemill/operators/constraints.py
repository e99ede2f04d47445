"""Column and key constraints. Parquet enforces none, so jobs check them before they publish."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tapemill.functions.columns import any_of
from tapemill.functions.times import format_wall_clock

_MAX_ERROR_EXAMPLES = 3


class DataQualityError(Exception):
    """Raised when rows violate a constraint that a job depends on."""


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``DataQualityError``, with a few examples, if there are any violations."""
    if examples := violations.take(_MAX_ERROR_EXAMPLES):
        raise DataQualityError(
            f"{message}, for example: {[row.asDict() for row in examples]}"
        )


def find_column_violations(
    rows: DataFrame,
    not_null: Sequence[str],
    max_length: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return each row once per rule it violates, with the ``column_name`` and ``rule_name``."""
    rules = [(name, "not_null", F.col(name).isNull()) for name in not_null]
    rules += [
        (name, "max_length", F.length(name) > n)
        for name, n in (max_length or {}).items()
    ]
    violations = [
        F.when(
            is_violated,
            F.struct(F.lit(name).alias("column_name"), F.lit(rule).alias("rule_name")),
        )
        for name, rule, is_violated in rules
    ]
    invalid_rows = rows.filter(any_of(is_violated for _, _, is_violated in rules))
    return invalid_rows.select("*", F.inline(F.array_compact(F.array(*violations))))


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate key values, with their row count as ``copies``."""
    return rows.groupBy(*key).agg(F.count("*").alias("copies")).filter("copies > 1")


def describe_duplicate_keys(
    rows: DataFrame, key: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return duplicate keys as ``key_text``; ``distinct_rows`` above 1 means the rows conflict."""
    key_parts = [
        (
            format_wall_clock(F.col(name))
            if isinstance(rows.schema[name].dataType, TimestampNTZType)
            else F.col(name).cast("string")
        )
        for name in key
    ]
    return (
        rows.groupBy(rows.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*group_cols, *key)
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("distinct_rows"))
        .filter("copies > 1")
        .select(
            *group_cols,
            F.concat_ws("|", *key_parts).alias("key_text"),
            "copies",
            "distinct_rows",
        )
    )


def require_key(rows: DataFrame, key: Sequence[str], table_name: str) -> None:
    """Raise ``DataQualityError`` unless the key is non-null and unique in every row."""
    has_null_key = any_of(map(F.isnull, key))
    violations = rows.groupBy(*key).count().filter((F.col("count") > 1) | has_null_key)
    require_no_violations(
        violations, f"{table_name} has a null or repeated key ({', '.join(key)})"
    )
