"""Column helpers for labelling, looking up and masking values."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(operator.or_, conditions)


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none is true."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(otherwise))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the labels of all true conditions."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.array_compact(F.array(*labels))


def lookup(key: Column, mapping: Mapping[str, str | int]) -> Column:
    """Look up the key in a small static mapping, returning null for unknown keys."""
    return F.coalesce(
        *[F.when(key == map_key, value) for map_key, value in mapping.items()]
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so downstream filters and projections reuse its result.

    Predicate pushdown inlines an ordinary expression into each filter, so a document would be
    parsed once per copy. Catalyst never pushes a filter below a generator it depends on.
    """
    return F.explode(F.array(expr))


def let(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``expr``, evaluating ``expr`` only once, even inside another lambda."""
    return F.transform(F.array(expr), lambda x: func(x))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, avoiding the Unicode table Spark's ``lower`` builds per JVM."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters. See ``ascii_lower``."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def mask_access_keys(text: Column | str, any_case: bool = False) -> Column:
    """Mask every ``apikey=`` parameter value, since error messages include full URLs."""
    pattern = ("(?i)" if any_case else "") + r"""apikey=[^&'"\s]*"""
    return F.regexp_replace(text, pattern, "apikey=***")
