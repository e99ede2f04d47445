"""Strict parsing of JSON documents.

Spark's parsers ignore trailing content after the first value, so ``{"a": 1} oops`` would pass as
valid JSON. Each input is therefore wrapped in an array and followed by a sentinel containing its
hash. The sentinel is parsed as the second element only if the input is exactly one complete value.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapemill.functions.columns import let

_SENTINEL_KEY = "_seal"
_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_TYPES = {
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}

# Spark parses an unquoted number with a fraction or exponent as a double. These patterns match
# field values that could lose precision. The second skips string literals, so replacing its
# matches with ``QUOTED_NUMBER`` quotes only those values.
_LONG_NUMBER = r"(?=-?[\d.]{15}|-?[\d.]++[eE])-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?=\s*+[,}])"
MAYBE_LONG_NUMBER = rf":\s*+{_LONG_NUMBER}"
UP_TO_LONG_NUMBER = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^":]++|:(?!\s*+{_LONG_NUMBER}))*+:\s*+)({_LONG_NUMBER})'
QUOTED_NUMBER = '$1"$2"'


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON value of any type."""
    return _parse_wrapped(text).isNotNull()


def parse_object(text: Column) -> Column:
    """Parse a JSON object into a map of variants, returning null for any other input."""
    return _parse_as(text, "map<string, variant>")


def parse_members(
    text: Column, keys: Iterable[str] = (), field_type: str = "variant"
) -> Column:
    """Parse selected top-level fields into a struct, or return null if not a JSON object.

    A missing field is SQL null, while a JSON null is a non-null variant. Other fields are
    validated but not materialized, which is by far the cheapest way to parse a large document.
    """
    fields = [f"`{key}`: {field_type}" for key in keys]
    return _parse_as(
        text, f"struct<{', '.join([*fields, f'{_SENTINEL_KEY}: string'])}>"
    )


def parse_series(
    text: Column, series_key: str, field_keys: Iterable[str] = ()
) -> Column:
    """Parse the top-level ``series_key`` object into a map from entry key to string fields."""
    return F.get(parse_all_series(text, [series_key], field_keys), 0)


def parse_all_series(
    text: Column, series_keys: Sequence[str], field_keys: Iterable[str]
) -> Column:
    """Parse several series in one pass, returning an array with a map or null per series key.

    Non-object entries map to null. The typed parser rejects a series with such an entry, so
    those rare documents fall back to variant parsing, which takes three times as long.
    Both quoted and unquoted numbers keep their full precision.
    """
    fields = ", ".join(f"`{key}`: string" for key in field_keys)
    series_type = f"map<string, struct<{fields}>>"

    def extract_series(key: str, json_text: Column, members: Column) -> Column:
        fallback = F.try_variant_get(
            _parse_wrapped(json_text), f'$[0]["{key}"]', series_type
        )
        may_contain_key = json_text.contains(key) | json_text.contains("\\")
        return F.coalesce(members[key], F.when(may_contain_key, fallback))

    def extract_all_series(json_text: Column) -> Column:
        parsed = parse_members(json_text, series_keys, series_type)
        return let(
            parsed,
            lambda members: F.array(
                [extract_series(k, json_text, members) for k in series_keys]
            ),
        )

    quoted_text = F.regexp_replace(text, UP_TO_LONG_NUMBER, QUOTED_NUMBER)
    lossless_text = F.when(text.rlike(MAYBE_LONG_NUMBER), quoted_text).otherwise(text)
    return (
        let(lossless_text, extract_all_series) if fields else extract_all_series(text)
    )


def object_keys(text: Column) -> Column:
    """Return the top-level keys, or null if the text is not a JSON object."""
    return F.when(parse_members(text).isNotNull(), F.json_object_keys(text))


def get_member(variant: Column, key: str) -> Column:
    """Return a variant's field by exact key, or null if missing or the variant is not an object."""
    return F.try_variant_get(variant, f'$["{key}"]', "variant")


def as_string(variant: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))


def json_type(variant: Column) -> Column:
    """Return a variant's JSON type: object, array, string, boolean, null or number."""
    type_names = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    type_name = F.try_element_at(
        type_names, F.substring_index(F.schema_of_variant(variant), "<", 1)
    )
    # Detect objects with a cast: inferring a whole series' schema costs as much as parsing it.
    is_object = variant.try_cast("struct<>").isNotNull()
    return F.when(is_object, "object").otherwise(F.coalesce(type_name, F.lit("number")))


def _parse_as(text: Column, object_type: str) -> Column:
    parsed = F.array(
        F.from_json(_wrap_with_sentinel(text), f"array<{object_type}>", _STANDARD_JSON)
    )
    validated = F.filter(
        parsed, lambda pair: F.get(pair, 1)[_SENTINEL_KEY].cast("string") == _seal(text)
    )
    return F.get(F.get(validated, 0), 0)


def _parse_wrapped(text: Column) -> Column:
    """Return the ``[document, sentinel]`` variant, or null. Unwrapping would copy the document."""
    parsed = F.array(F.try_parse_json(_wrap_with_sentinel(text)))
    path = f"$[1].{_SENTINEL_KEY}"
    validated = F.filter(
        parsed, lambda pair: F.try_variant_get(pair, path, "string") == _seal(text)
    )
    return F.get(validated, 0)


def _seal(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _wrap_with_sentinel(text: Column) -> Column:
    return F.concat(
        F.lit("["), text, F.lit(f',{{"{_SENTINEL_KEY}":"'), _seal(text), F.lit('"}]')
    )
