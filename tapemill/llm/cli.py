"""Each corpus operator as a command that reads a Parquet table and writes to a new folder."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill.llm.decontamination import with_contamination
from tapemill.llm.jaccard import drop_near_duplicates
from tapemill.llm.language import (
    fit_languages,
    load_language_model,
    save_language_model,
    with_language,
)
from tapemill.llm.mixing import mix_documents, named_weights
from tapemill.llm.neighbours import SearchConfig, nearest_neighbours
from tapemill.llm.page_diff import extract_main_text
from tapemill.llm.pii import fit_pii_model, with_pii_redaction
from tapemill.llm.pii_examples import generate_synthetic_examples
from tapemill.llm.secret_scan import ALLOWED_VALUES, with_secrets
from tapemill.llm.token_counts import with_token_counts
from tapemill.llm.token_files import write_token_files
from tapemill.session import build_session

# A command returns the DataFrame to write, or None if it has already written its own output format.
Command = Callable[[DataFrame, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a Spark session if none is given."""
    args = _build_parser().parse_args(argv)
    result = args.command((spark or build_session()).read.parquet(args.input), args)
    if result is not None:
        result.write.parquet(args.output)


def _extract(pages: DataFrame, args: Namespace) -> DataFrame:
    """Extract the main text of pages with page_id, url and html."""
    return extract_main_text(pages)


def _fit_languages(docs: DataFrame, args: Namespace) -> None:
    """Train and save a language identification model on documents with text and lang."""
    save_language_model(docs.sparkSession, fit_languages(docs), args.output)


def _label_languages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add each document's predicted language and its probability using a saved model."""
    return with_language(docs, load_language_model(docs.sparkSession, args.model))


def _deduplicate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document from each group of exact or near duplicates."""
    return drop_near_duplicates(docs, args.width, args.percent)


def _decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop contaminated documents and remove benchmark matches from the rest."""
    annotated = with_contamination(docs, docs.sparkSession.read.parquet(args.benchmark))
    return _replace_text(
        annotated.filter("NOT contaminated").drop("contaminated"), "clean_text"
    )


def _redact_secrets(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace credentials with placeholders and record their spans."""
    return _replace_text(
        with_secrets(docs, allowed_values=[*ALLOWED_VALUES, *args.allow]), "redacted"
    )


def _redact_pii(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace PII with placeholders and record its spans."""
    spark = docs.sparkSession
    examples = (
        spark.read.parquet(args.examples)
        if args.examples
        else generate_synthetic_examples(spark)
    )
    return _replace_text(with_pii_redaction(docs, fit_pii_model(examples)), "redacted")


def _mix(docs: DataFrame, args: Namespace) -> DataFrame:
    """Downsample or upsample the named sources so that their word shares match their weights."""
    return mix_documents(
        docs, named_weights(dict(args.weights)), args.share, seed=args.seed
    )


def _count_tokens(docs: DataFrame, args: Namespace) -> DataFrame:
    """Count each document's bytes and tokens."""
    return with_token_counts(docs, args.tokenizer).drop("text")


def _encode(docs: DataFrame, args: Namespace) -> None:
    """Write the documents as binary token files."""
    write_token_files(docs, args.output, args.tokenizer, args.end_id)


def _neighbours(rows: DataFrame, args: Namespace) -> DataFrame:
    """Find the nearest neighbours of each query embedding by inner product."""
    queries = rows.sparkSession.read.parquet(args.queries)
    return nearest_neighbours(rows, queries, args.k, SearchConfig(recall=args.recall))


def _replace_text(docs: DataFrame, column: str) -> DataFrame:
    return docs.withColumn("text", F.col(column)).drop(column)


def _weight(setting: str) -> tuple[str, float]:
    source, weight = setting.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m tapemill.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command, **options: dict) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("input", help="Parquet file or folder")
        subparser.add_argument("output", help="folder that does not exist yet")
        for option, settings in options.items():
            subparser.add_argument(f"--{option.replace('_', '-')}", **settings)

    def path_option(help_text: str) -> dict:
        return {"required": True, "metavar": "PATH", "help": help_text}

    def numeric_option(default: float, help_text: str) -> dict:
        return {
            "type": type(default),
            "default": default,
            "help": f"{help_text} ({default})",
        }

    tokenizer = path_option("vocabulary file")
    add_command("extract", _extract)
    add_command("fit-languages", _fit_languages)
    add_command(
        "label-languages",
        _label_languages,
        model=path_option("output of fit-languages"),
    )
    add_command(
        "deduplicate",
        _deduplicate,
        width=numeric_option(5, "words per shingle"),
        percent=numeric_option(80, "least similarity of near copies"),
    )
    add_command(
        "decontaminate",
        _decontaminate,
        benchmark=path_option("Parquet with item_id and text"),
    )
    add_command(
        "redact-secrets",
        _redact_secrets,
        allow={
            "nargs": "+",
            "default": [],
            "help": "patterns of random-looking public values",
        },
    )
    add_command(
        "redact-pii",
        _redact_pii,
        examples={"help": "Parquet with text and annotated spans"},
    )
    add_command(
        "mix",
        _mix,
        weights={
            "required": True,
            "nargs": "+",
            "type": _weight,
            "metavar": "SOURCE=WEIGHT",
        },
        share=numeric_option(1.0, "size of the mix relative to the input"),
        seed=numeric_option(0, "seed of the documents' order"),
    )
    add_command("count-tokens", _count_tokens, tokenizer=tokenizer)
    add_command(
        "encode",
        _encode,
        tokenizer=tokenizer,
        end_id=numeric_option(0, "id that ends each document"),
    )
    add_command(
        "neighbours",
        _neighbours,
        queries=path_option("Parquet with vec_id and embedding"),
        k=numeric_option(20, "neighbours per query"),
        recall=numeric_option(
            SearchConfig().recall, "share of the true neighbours to find"
        ),
    )
    return parser
