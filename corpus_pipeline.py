"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)`. Every stage except the last preserves its input
columns, regardless of their names, and updates `n_chars` when the text changes. All stages accept
an empty DataFrame. See the operator docstrings for how null ids, long texts and ties are handled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from reelmatch.llm.decontamination import decontaminate
from reelmatch.llm.language import fit_language_model, identify_languages
from reelmatch.llm.line_dedup import deduplicate_lines
from reelmatch.llm.packing import pack_sequences
from reelmatch.llm.queries import is_held_out
from reelmatch.llm.simhash import drop_near_duplicates
from reelmatch.llm.tables import read_corpus_table, materialize_step, unique_column_name
from reelmatch.llm.tokens import count_tokens

# Low enough to keep documents that mix two or three of the corpus languages.
MIN_LANGUAGE_SCORE = 0.3
# In nats: drop a document if its n-grams are about seven times less likely than is typical.
MAX_LANGUAGE_DEVIATION = 2.0


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only documents written in one of the corpus's labelled languages.

    A text must both score high enough for a known language and have a likelihood typical of that
    language. This filters out gibberish and other languages in the same script, although a closely
    related language may pass.

    Null texts and texts with no letters are dropped. The filter ignores a row's own label and
    treats duplicate rows identically. If there are no labels to train on, every text that contains
    a letter is kept.
    """
    model = fit_language_model(docs.filter(~is_held_out()))
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    output_col = unique_column_name(docs, "language")
    labelled = identify_languages(
        docs, model, output=output_col, max_misfit=MAX_LANGUAGE_DEVIATION
    )
    return labelled.filter(col(output_col)["score"] >= MIN_LANGUAGE_SCORE).drop(
        output_col
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank.

    Texts that were already null or blank are kept unchanged. Duplicate rows get the same edits.
    """
    output_col = unique_column_name(docs, "deduplicated")
    edited = deduplicate_lines(docs, output=output_col)
    return _apply_edits(
        edited, output_col, size(col(output_col)["removed"]) > 0, must_keep=r"\S"
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates.

    Duplicate rows collapse to one. All texts with no words, including nulls, form a single cluster.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match the `benchmark` table, and drop documents left with no words.

    Texts that were already null or had no words are kept unchanged. Duplicate rows get the same
    edits.
    """
    output_col = unique_column_name(docs, "contamination")
    edited = decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), output=output_col
    )
    return _apply_edits(
        edited, output_col, col(output_col)["n_hit"] > 0, must_keep=r"[\p{L}\p{N}]"
    )


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences. Null or empty texts get a row with no placement."""
    return pack_sequences(count_tokens(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("best_fit_packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_step(stage(spark, docs, sf_dir), name)
    return docs


def _apply_edits(
    docs: DataFrame, edit_col: str, is_changed: Column, must_keep: str
) -> DataFrame:
    """Update `text` from the `edit_col` struct. Drop changed rows that don't match `must_keep`."""
    text = col(edit_col)["text"]
    updates = {"text": text}
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(is_changed, length).otherwise(col("n_chars"))
    return (
        docs.filter(~is_changed | text.rlike(must_keep))
        .withColumns(updates)
        .drop(edit_col)
    )
