"""Synthetic training examples for the PII model, for teams without labelled data.

Every value is generated from a template: ``#`` is a random digit, ``%`` a digit from 2 to 9, ``?``
a letter and ``^`` a hex digit. ``!`` is a card's check digit and ``=`` an IBAN's check digits.
"""

import json
from string import ascii_lowercase, digits, hexdigits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill.llm.pii_candidates import extract_digits, iban_remainder, luhn_remainder

_PLACEHOLDER_ALPHABETS = {
    "#": digits,
    "%": digits[2:],
    "?": ascii_lowercase,
    "^": hexdigits[:16],
}
# Templates labelled as PII unless they follow a non-PII prefix.
_UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "?????.????@??????.com",
        "????##@????.??????.org",
        "?????? [at] ?????? [dot] com",
        "????.?????(at)??????.de",
        "????? at ??????? dot org",
        "????? AT ????? DOT net",
    ],
    "ip": [
        "1##.%#.1##.%",
        "%#.1##.#.%#",
        "2^^^:^^^:^^^^::^^^",
        "2^^^:^^^^:^^:^:^^^^:^^^:^^^^:^^",
    ],
    "card": [
        "4##############!",
        "5### #### #### ###!",
        "4###-####-####-###!",
        "5###.####.####.###!",
        "37## ###### ####!",
        "34############!",
    ],
    "phone": [
        "+1 (%##) ###-####",
        "+4# %# #######",
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "0% ## ## ## ##",
        "0%# #### ####",
    ],
    "ssn": ["%##-##-####", "1##-##-####", "0##-##-####"],
    "iban": [
        "DE= #### #### #### #### ##",
        "ES=####################",
        "GB= WEST #### #### #### ##",
    ],
}
# Templates labelled as PII only when they follow a prefix for their kind.
_AMBIGUOUS_TEMPLATES = {
    "card": ["################", "#### #### #### ####", "####-####-####-####"],
    "phone": ["%#########", "%## ### ###", "0%## #######", "%## ### ####"],
    "ssn": ["#########", "### ## ####"],
    "iban": ["DE## #### #### #### #### ##", "FR#########################"],
}
_NON_PII_TEMPLATES = [
    "20##-0%-1# 1#:%#:##",
    "1#:%#:##",
    "%.#.%###.%##",
    "1#.#.%####.#",
    "978-#-###-#####-#",
    "19## 19## 20## 20##",
    "% %# ## % ### ## %# ###",
    "%##.###.###",
    "%## ### ### ###",
    "0.#########",
    "%.###############",
    "1#########",
    "1############",
    "^^^^#########^^^^^^^^",
    "????? at ????.?????",
    "???? at www.???????.org",
    "AB##CDEF####GHJK####",
]
_PII_PREFIXES = {
    "email": ["email ", "Contact: ", "write to ", "courriel : "],
    "ip": ["IP ", "login from ", "client address: ", "host "],
    "card": ["card number ", "Visa: ", "Kreditkarte ", "tarjeta "],
    "phone": ["call me on ", "Tel. ", "phone: ", "teléfono "],
    "ssn": ["SSN ", "SSN: ", "social security number ", "taxpayer id "],
    "iban": ["IBAN ", "transfer to ", "Konto: ", "compte "],
}
_NON_PII_PREFIXES = [
    "order ",
    "Invoice no. ",
    "serial ",
    "part number ",
    "SKU-",
    "/item/",
    "$",
]
_SUFFIXES = [" ", ". ", ", ", "\n", ") ", " | "]


def generate_synthetic_examples(spark: SparkSession, count: int = 8000) -> DataFrame:
    """Generate ``count`` short texts with one value each. ``spans`` holds the offsets of PII values."""
    cases = [(template, "", False) for template in _NON_PII_TEMPLATES * 4]
    for templates, default_label in (
        (_UNAMBIGUOUS_TEMPLATES, True),
        (_AMBIGUOUS_TEMPLATES, False),
    ):
        for kind, template in (
            (kind, template) for kind in templates for template in templates[kind]
        ):
            cases += [(template, prefix, True) for prefix in _PII_PREFIXES[kind]]
            cases += [(template, "", default_label)] * 6
            if kind in _AMBIGUOUS_TEMPLATES and not set(template) & set("!=+"):
                cases += [(template, prefix, False) for prefix in _NON_PII_PREFIXES]

    template, prefix_col, is_personal = (
        _pick(field, F.col("id")) for field in zip(*cases)
    )
    parts = spark.range(count).select(
        F.concat(_fill_template(F.lit("???? ?? ?????? "), 1), prefix_col).alias(
            "before"
        ),
        _fill_template(template, 2).alias("value"),
        F.concat(
            _pick(_SUFFIXES, F.xxhash64("id")), _fill_template(F.lit("????? ???"), 3)
        ).alias("after"),
        is_personal.cast("boolean").alias("is_personal"),
    )
    card_check = (
        10 - luhn_remainder(F.concat(extract_digits(F.col("value")), F.lit("0")))
    ) % 10
    iban_check = 98 - iban_remainder(F.replace("value", F.lit("="), F.lit("00")))
    value = F.replace("value", F.lit("!"), card_check.cast("string"))
    value = F.replace(value, F.lit("="), F.format_string("%02d", iban_check))
    parts = parts.withColumn("value", value)
    start = F.length("before")
    span = F.struct(start.alias("start"), (start + F.length("value")).alias("end"))
    spans = F.array_compact(F.array(F.when(F.col("is_personal"), span)))
    return parts.select(
        F.concat("before", "value", "after").alias("text"), spans.alias("spans")
    )


def _pick(choices: list | tuple, index: Column) -> Column:
    choices_array = F.from_json(F.lit(json.dumps(choices)), "array<string>")
    return choices_array[F.pmod(index, len(choices)).cast("int")]


def _fill_template(template: Column, salt: int) -> Column:
    alphabets = F.create_map(
        *(F.lit(text) for pair in _PLACEHOLDER_ALPHABETS.items() for text in pair)
    )

    def fill_placeholder(character: Column, position: Column) -> Column:
        options = F.coalesce(alphabets[character], character)
        index = F.pmod(F.xxhash64("id", position, F.lit(salt)), F.length(options))
        return F.substring(options, index.cast("int") + 1, 1)

    return F.array_join(F.transform(F.split(template, ""), fill_placeholder), "")
