"""Corpus pipeline: language filtering, deduplication, decontamination, mixing and tokenization.

Every stage takes a Spark session, the previous stage's output and the dataset directory. All but
the last return the ``documents`` schema. Each processes full texts without truncation and returns
an empty result for empty input.
"""

import logging
from argparse import ArgumentParser
from collections.abc import Callable
from functools import partial
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill.llm import corpus
from tapemill.llm.decontamination import with_contamination
from tapemill.llm.encoding import resolve_tokenizer_path
from tapemill.llm.jaccard import drop_near_duplicates
from tapemill.llm.language import LETTER, fit_languages, with_language
from tapemill.llm.mixing import cyclic_weights, mix_documents
from tapemill.llm.token_files import token_checksums, write_token_files
from tapemill.session import build_session
from tapemill.sources.files import FileSystem
from tapemill.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that score at least ``MIN_LANGUAGE_SCORE`` for a language in the corpus.

    Texts that are null, empty or contain no letters are dropped. If no document has a ``lang``
    label to train on, only those are dropped. Remaining rows are unchanged, including duplicates
    and extra columns.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(LETTER))
    scored = with_language(_nest_columns(docs), model)
    return _unnest_columns(scored.filter(F.col("score") >= MIN_LANGUAGE_SCORE))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping each group's lowest-ID document unchanged.

    Identical rows are reduced to one. Rows with no ID or no words are never grouped and are kept.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark.

    All other rows are unchanged, including null and empty texts, duplicates and extra columns.
    """
    scored = with_contamination(
        _nest_columns(docs), corpus.read_corpus(spark, sf_dir, "benchmark")
    )
    return _unnest_columns(scored.filter("NOT contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its weighted share of the total word count.

    Upsampled documents repeat with their original ID, and documents with no words are dropped.
    ``n_chars`` is recomputed because one document per source may be truncated to fit the budget.
    """
    mixed = mix_documents(docs, cyclic_weights(corpus.SOURCE_WEIGHTS))
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write every row to token files and return checksums of their contents.

    ``folder`` defaults to a new shared scratch directory. Duplicate rows are all written, a null or
    empty text is encoded as just the end token, and columns other than ``doc_id`` and ``text`` are
    ignored.
    """
    folder = folder or new_scratch_path(spark, "tokens")
    write_token_files(docs, folder, resolve_tokenizer_path(corpus.TOKENIZER))
    return token_checksums(spark, folder)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    token_folder: str | None = None,
    work_folder: str | None = None,
) -> DataFrame:
    """Run all stages on a dataset's documents, checkpointing each result in ``work_folder``.

    ``work_folder`` defaults to a new shared scratch directory. To skip completed stages, pass the
    directory of an earlier run over the same, unchanged dataset.
    """
    folder = work_folder or new_scratch_path(spark, "corpus")
    docs = corpus.read_corpus(spark, sf_dir)
    input_path = FileSystem(spark, sf_dir).qualified(sf_dir)
    for name, stage in STAGES:
        options = {"folder": token_folder} if stage is write_tokens else {}
        # Key the checkpoint by input path and options so it is never reused for another input.
        checkpoint_key = uuid5(NAMESPACE_URL, f"{input_path} {options}").hex
        compute = partial(stage, spark, docs, sf_dir, **options)
        input_path = _checkpoint_stage(
            spark, f"{folder}/{name}/{checkpoint_key}", compute
        )
        docs = spark.read.parquet(input_path)
    return docs


def main() -> None:
    """Turn a dataset's documents into token files."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "dataset", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token files")
    parser.add_argument(
        "--work", help="folder for the stages' results; name it again to resume"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    written = run(build_session(), args.dataset, args.output, args.work)
    written.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


def _checkpoint_stage(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> str:
    """Return the path of a stage's checkpoint, computing it first if needed.

    Each attempt writes to its own directory, and a marker file records the successful one.
    """
    fs = FileSystem(spark, folder)
    marker_path = f"{folder}/finished"
    if not fs.exists(marker_path):
        attempt = f"attempt-{uuid4().hex}"
        logger.info("computing %s/%s", folder, attempt)
        compute().write.parquet(f"{folder}/{attempt}")
        fs.create_text(marker_path, attempt)
    return fs.qualified(f"{folder}/{fs.read_text(marker_path)}")


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Nest columns in a struct so operators can't overwrite them, keeping ``text`` top-level."""
    rows = docs.select(F.struct("*").alias("doc"), "text")
    return rows.withColumn("doc", F.col("doc").withField("text", F.lit("")))


def _unnest_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("doc").withField("text", F.col("text")).alias("doc")
    ).select("doc.*")


if __name__ == "__main__":
    main()
