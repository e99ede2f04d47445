"""Reports that apply each corpus operator to a whole table of a dataset."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill.functions.columns import let
from tapemill.llm import corpus, pii_candidates, secret_scan, spans
from tapemill.llm.corpus import read_corpus
from tapemill.llm.decontamination import with_contamination
from tapemill.llm.encoding import resolve_tokenizer_path
from tapemill.llm.jaccard import jaccard_components
from tapemill.llm.language import fit_languages, with_language
from tapemill.llm.mixing import cyclic_weights, plan_mix
from tapemill.llm.neighbours import nearest_neighbours
from tapemill.llm.page_diff import extract_main_text
from tapemill.llm.pii import fit_pii_model, with_pii_redaction
from tapemill.llm.pii_examples import generate_synthetic_examples
from tapemill.llm.token_counts import with_token_counts
from tapemill.llm.token_files import token_checksums, write_token_files
from tapemill.sources.dataset import repartition_small_scan
from tapemill.sources.scratch import new_scratch_path


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing the site template and boilerplate."""
    texts = extract_main_text(
        repartition_small_scan(read_corpus(spark, data_dir, "pages"))
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_shared_lines")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components at 90% Jaccard similarity of 3-word shingles."""
    return jaccard_components(
        repartition_small_scan(read_corpus(spark, data_dir)), width=3, percent=90
    )


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, and read back each one's location, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus(spark, data_dir),
        output_dir,
        resolve_tokenizer_path(corpus.TOKENIZER),
    )
    return token_checksums(spark, output_dir)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document, sorted by start offset and then by kind."""
    kinds = secret_scan.BASE_KINDS + tuple(
        alphabet.kind for alphabet in secret_scan.ALPHABETS
    )
    scanned_docs = secret_scan.with_secrets(
        repartition_small_scan(read_corpus(spark, data_dir))
    )
    sorted_spans = spans.sort_spans(
        F.col("secrets"), lambda s: [s["start"], _kind_priority(s, kinds)]
    )
    return _summarize_findings(scanned_docs, sorted_spans, secret_scan.BASE_KINDS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the word count taken from each document when source weights cycle through 1, 2, 3."""
    plan = plan_mix(read_corpus(spark, data_dir), cyclic_weights(corpus.SOURCE_WEIGHTS))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and the benchmark items matched."""
    docs = repartition_small_scan(read_corpus(spark, data_dir)).select("doc_id", "text")
    return with_contamination(docs, read_corpus(spark, data_dir, "benchmark")).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document, sorted by kind and then by start offset."""
    scanned_docs = with_pii_redaction(
        read_corpus(spark, data_dir), fit_pii_model(generate_synthetic_examples(spark))
    )
    kinds = pii_candidates.KINDS
    sorted_spans = spans.sort_spans(
        F.col("personal_data"), lambda s: [_kind_priority(s, kinds), s["start"]]
    )
    return _summarize_findings(scanned_docs, sorted_spans, pii_candidates.BASE_KINDS)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product, among all embeddings, for every 20th ID."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those exceeding a 1,024-token context window."""
    docs = repartition_small_scan(read_corpus(spark, data_dir))
    counts = with_token_counts(docs, resolve_tokenizer_path(corpus.TOKENIZER))
    over_limit = F.col("n_tokens") > corpus.CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% marked ``held_out`` are excluded from training."""
    docs = read_corpus(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = with_language(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _kind_priority(span: Column, kinds: Sequence[str]) -> Column:
    return F.array_position(F.lit(list(kinds)), span["kind"])


def _summarize_findings(
    docs: DataFrame, sorted_spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    """Return per-kind counts and a digest of the base spans, plus all spans as ``kind:start:end``."""

    def serialize_spans(findings: Column) -> Column:
        entries = F.transform(
            findings, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_kind(findings: Column, kind: str) -> Column:
        return (
            F.size(F.filter(findings, lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def build_report(findings: Column) -> Column:
        base_spans = F.filter(findings, lambda s: s["base"])
        digest = F.sha2(serialize_spans(base_spans), 256).alias("base_sha256")
        counts = [count_kind(base_spans, kind) for kind in base_kinds]
        return F.struct(*counts, digest, serialize_spans(findings).alias("spans"))

    return docs.select(
        "doc_id", let(sorted_spans, build_report).alias("report")
    ).select("doc_id", "report.*")
