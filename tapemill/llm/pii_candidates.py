"""High-recall generators of candidate PII spans, and the features used to classify them."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapemill.functions.columns import let
from tapemill.llm import spans

KINDS = ("email", "ip", "card", "phone", "ssn", "iban")
BASE_KINDS = KINDS[:4]

# English, German, French and Spanish keywords that typically precede each kind of PII.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|contact|write|reach|courriel|correo|kontakt",
    "ip": "ip|ipv[46]|host|client|login|address|adresse|dirección",
    "card": "card|visa|mastercard|amex|credit|kreditkarte|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|telefon|handy|téléphone|tél|teléfono|móvil",
    "ssn": "ssn|social security|taxpayer|seguro social",
    "iban": "iban|account|transfer|konto|compte|cuenta",
}
# Keywords that typically precede non-personal numbers, such as order or product IDs.
_NON_PII_KEYWORDS = (
    "order|invoice|isbn|sku|serial|part|version|build|ticket|tracking|total|item|timestamp"
    "|bestellung|rechnung|commande|facture|pedido|factura"
)
_LOCAL_PART = "[A-Za-z0-9._%+-]"
_OBFUSCATED_AT = r"(?: ?[\[({]at[\])}] ?| at )"
_OBFUSCATED_DOT = r"(?: ?[\[({]dot[\])}] ?| dot )"
_MAX_FEATURE_VALUE = 64


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from a string."""
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""

    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (1 + position % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, term: (acc + term) % 10)


def iban_remainder(value: Column) -> Column:
    """Return the ISO 13616 mod-97 checksum, which is 1 for a valid IBAN."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).try_cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(
        F.regexp_replace(value, "[^A-Z0-9]+", ""), "^(.{4})(.*)$", "$2$1"
    )
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )


def _is_card(value: Column) -> Column:
    return F.length(extract_digits(value)).between(16, 19) & (
        luhn_remainder(extract_digits(value)) == 0
    )


def _is_phone(value: Column) -> Column:
    return F.length(extract_digits(value)).between(8, 15)


class CandidateGenerator(NamedTuple):
    """A rule that selects matches of ``pattern`` with at least ``min_length`` characters.

    ``sign`` names the prefilter a text must pass before the pattern is run. A match that passes
    ``is_base`` is treated as PII regardless of its score.
    """

    kind: str
    sign: str
    pattern: str
    min_length: int
    is_base: Callable[[Column], Column] = lambda value: F.lit(False)


# Possessive quantifiers and look-behinds keep every pattern linear in the length of the text.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "at",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        5,
        lambda value: F.lit(True),
    ),
    CandidateGenerator(
        "ip", "digit", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+", 7, _is_ipv4_address
    ),
    CandidateGenerator("card", "digit", r"[0-9](?:[\x20-]?[0-9])++", 13, _is_card),
    CandidateGenerator("phone", "digit", r"\+[0-9][\x20().0-9-]+[0-9]", 8, _is_phone),
    CandidateGenerator(
        "email",
        "spelled",
        rf"(?i)(?<!{_LOCAL_PART}){_LOCAL_PART}++{_OBFUSCATED_AT}[a-z0-9-]++"
        rf"(?:(?:{_OBFUSCATED_DOT}|\.)[a-z0-9-]++)++",
        8,
    ),
    CandidateGenerator(
        "ip",
        "colon",
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?![\w:])",
        6,
    ),
    CandidateGenerator(
        "card",
        "digit",
        r"(?<!\d)\d{4}([ .-]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})(?!\d)",
        15,
    ),
    CandidateGenerator(
        "phone",
        "digit",
        r"(?<![\d(])(?:(?:\(\d{2,5}\) ?|\d{3,5}[ ./-]?)\d{3,4}[ .-]?\d{3,4}"
        r"|0\d(?:[ .]\d\d){4})(?!\d)",
        9,
    ),
    CandidateGenerator("ssn", "digit", r"(?<!\d)\d{3}([ -]?)\d\d\1\d{4}(?!\d)", 9),
    CandidateGenerator(
        "iban",
        "digit",
        r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
        16,
    ),
)


def candidates(text: Column) -> Column:
    """Return all candidate spans, which may overlap, as ``start, end, kind, base, features``."""
    # Each prefilter tests for a required part of its generators' patterns, so no match is missed.
    prefilters = F.struct(
        text.contains("@").alias("at"),
        text.rlike("[0-9]").alias("digit"),
        text.contains(":").alias("colon"),
        text.rlike(f"(?i){_OBFUSCATED_AT}").alias("spelled"),
    )

    def run_generator(index: int, flags: Column) -> Column:
        generator = CANDIDATE_GENERATORS[index]
        matches = spans.matches(text, generator.pattern, flags[generator.sign])
        return F.transform(
            F.filter(
                matches, lambda match: F.length(match["value"]) >= generator.min_length
            ),
            lambda match: F.struct(
                match.alias("match"),
                F.lit(index).alias("generator"),
                F.lit(generator.kind).alias("kind"),
                generator.is_base(match["value"]).alias("base"),
                _is_preceded_by(match, _CONTEXT_KEYWORDS[generator.kind]).alias(
                    "announced"
                ),
            ),
        )

    def featurize(candidate: Column) -> Column:
        offsets = [candidate["match"][name].alias(name) for name in ("start", "end")]
        labels = [candidate[name].alias(name) for name in ("kind", "base")]
        return F.struct(*offsets, *labels, _build_features(candidate).alias("features"))

    indices = range(len(CANDIDATE_GENERATORS))
    raw_candidates = let(
        prefilters, lambda flags: F.concat(*(run_generator(i, flags) for i in indices))
    )
    return F.transform(raw_candidates, featurize)


def _is_preceded_by(match: Column, keywords: str) -> Column:
    return match["before"].rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})")


def _build_features(candidate: Column) -> Column:
    match = candidate["match"]
    value = match["value"]
    digits = extract_digits(match["value"])
    format_features = [
        candidate["generator"],
        candidate["base"],
        F.length(value),
        F.length(digits),
        F.regexp_count(value, F.lit("[^A-Za-z0-9]+")),
        F.left(digits, F.lit(1)).try_cast("int"),
        F.length(digits).between(13, 19) & (luhn_remainder(digits) == 0),
        (candidate["kind"] == "iban") & (iban_remainder(value) == 1),
        value.rlike(r"(?i)[\[({]| dot "),
        value.contains("."),
        value.contains("-"),
        value.contains(" "),
        value.rlike("[A-Za-z]"),
        value.rlike(r"(?i)\W(?:com|org|net|edu|gov|io|de|fr|es|uk)$"),
    ]
    context_features = [
        # "Contact us at example.com" refers to a website, not an email address.
        candidate["announced"] & ~value.rlike("(?i)^(?:us|me|him|her|them) at "),
        _is_preceded_by(match, _NON_PII_KEYWORDS),
        match["before"].rlike(r"[\p{L}_/=#$€£-]\z"),
        match["before"].rlike(r"\d[ .,:-]?\z"),
        match["after"].rlike(r"^[\p{L}_/%]|^ ?[$€£]"),
        match["after"].rlike(r"^[ .,:-]?\d"),
    ]
    features = (
        F.coalesce(feature.cast("int"), F.lit(0))
        for feature in format_features + context_features
    )
    return F.array(
        *(F.least(feature, F.lit(_MAX_FEATURE_VALUE)) for feature in features)
    )
