"""Queries that run each corpus operator on a full table in `data_dir` and return a flat report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from reelmatch.llm.chat import render_perspectives
from reelmatch.llm.decontamination import decontaminate
from reelmatch.llm.exact_dedup import find_exact_duplicates
from reelmatch.llm.language import fit_language_model, identify_languages
from reelmatch.llm.licenses import scan_licenses
from reelmatch.llm.line_dedup import deduplicate_lines
from reelmatch.llm.packing import pack_sequences
from reelmatch.llm.pii import KINDS, find_personal_data
from reelmatch.llm.simhash import near_duplicates
from reelmatch.llm.tables import read_corpus_table, text_or_empty
from reelmatch.llm.tokens import count_tokens

TOKEN_LIMIT = 512


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed.

    `removed` lists the dropped lines, each with the location of its cluster's canonical line.
    """
    docs = deduplicate_lines(_read_documents(spark, data_dir))
    return docs.select(
        "doc_id",
        "deduplicated.text",
        col("deduplicated.n_lines").cast("long").alias("n_lines"),
        _array_size(col("deduplicated.removed")).alias("n_removed"),
        "deduplicated.removed",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII detected in each document.

    The per-kind counts and `base_sha256` cover plain matches only; `spans` also includes obfuscated
    matches. Spans are formatted as comma-separated `kind:start:end` values.
    """

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def filter_by_kind(kind: str) -> Column:
        return F.filter(plain_spans, lambda span: span.kind == kind)

    spans = col("pii.spans")
    plain_spans = F.filter(spans, lambda span: ~span.disguised)
    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        (_array_size(spans) - _array_size(plain_spans)).alias("n_disguised"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the license phrases and notices in each document.

    `n_base`, `first_word`, `last_word` and `base_labels` describe exact phrase matches. `n_links`
    counts matches between text blocks and templates, and `labels` covers both match types. `score`
    is the highest containment among the template matches, or 0 if there are none.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    phrase_matches = col("phrase_places")
    template_matches = col("matches")
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_size(phrase_matches).alias("n_base"),
        array_min(phrase_matches.word).alias("first_word"),
        array_max(phrase_matches.word).alias("last_word"),
        format_labels(phrase_matches.label).alias("base_labels"),
        format_labels(concat(phrase_matches.label, template_matches.label)).alias(
            "labels"
        ),
        coalesce(array_max(template_matches.containment), lit(0.0)).alias("score"),
        _array_size(template_matches).alias("n_links"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate cluster."""
    components = near_duplicates(_read_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans, excluding the `held_out` 25% from training."""
    docs = _read_documents(spark, data_dir)
    model = fit_language_model(docs.filter(~is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id",
        coalesce(is_held_out(), lit(False)).alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
        "language.spans",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    return count_tokens(_read_documents(spark, data_dir)).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contaminated words and matched benchmark items per document, and list spans to remove.

    `items_sha256` is the digest of the matched item ids, sorted as strings and joined by commas.
    """
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    contamination = col("contamination")
    return decontaminate(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        _array_size(contamination["items"]).alias("n_items"),
        sha2(array_join(contamination["items"], ","), 256).alias("items_sha256"),
        (contamination["n_hit"] > 0).alias("contaminated"),
        "contamination.spans",
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in training sequences of 512 to 8,192 tokens."""
    return pack_sequences(count_tokens(_read_documents(spark, data_dir)))


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as training text with loss masks, once per participant."""
    return render_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by identical text and mark the largest id in each group as kept."""
    return find_exact_duplicates(_read_documents(spark, data_dir), keep="largest")


def is_held_out() -> Column:
    """Return whether a document is in the fixed 25% held out from language ID training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _array_size(values: Column) -> Column:
    return size(values).cast("long")
