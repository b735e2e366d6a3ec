"""Tests that each corpus pipeline stage removes only the expected content."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from reelmatch.llm.tables import materialize_step
from reelmatch.session import literal_table
from tests.llm.brute_force import n_tokens
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
FOOTER = generate_text(1, 12)
QUESTION = generate_text(2, 30)
STORY = generate_text(3, 3000)
CLEAN_TEXTS = {doc_id: generate_text(doc_id, 80) for doc_id in range(10, 20)}
INPUT_TEXTS = {
    **CLEAN_TEXTS,
    1: None,
    2: "",
    3: "1234 %%%",
    20: f"{generate_text(20, 40)}\n{FOOTER}",
    21: f"{generate_text(21, 40)}\n{FOOTER}!",
    22: CLEAN_TEXTS[10],
    30: STORY,
    31: STORY[:9000] + STORY[9000:].replace(" ", "\n", 1),
    40: f"{generate_text(40, 50)} {QUESTION} {generate_text(41, 50)}",
    41: f"{QUESTION}?",
    None: generate_text(50, 9000),
}
EXPECTED_TEXTS = {
    **CLEAN_TEXTS,
    20: INPUT_TEXTS[20],
    21: generate_text(21, 40),
    30: STORY,
    40: f"{generate_text(40, 50)}  {generate_text(41, 50)}",
    None: INPUT_TEXTS[None],
}


def write_corpus(spark, output_dir, rows):
    docs_df = literal_table(spark, rows, DOCUMENTS_SCHEMA).withColumn(
        "n_chars", length("text") + lit(0)
    )
    with_conflicting_columns(docs_df).write.parquet(f"{output_dir}/documents.parquet")
    benchmark_df = literal_table(spark, [(1, QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rows = [
        (doc_id, text, None if doc_id == 12 else "xx", None)
        for doc_id, text in INPUT_TEXTS.items()
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), [*rows, rows[1]])


def test_each_stage_removes_expected_documents(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    schema = docs_df.schema
    expected_ids = set(INPUT_TEXTS)
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{1, 2, 3}, {22}, {31}, {41}]
    ):
        docs_df = materialize_step(stage(spark, docs_df, corpus_dir), name)
        rows, expected_ids = docs_df.collect(), expected_ids - removed_ids
        assert docs_df.schema == schema
        assert {row.doc_id for row in rows} == expected_ids
        assert all(row.n_chars == len(row.text) for row in rows)
        assert_conflicting_columns_preserved(rows[0])
    assert (
        len(rows) == len(EXPECTED_TEXTS)
        and {row.doc_id: row.text for row in rows} == EXPECTED_TEXTS
    )


def test_drops_gibberish_and_unlabelled_languages_in_known_script(spark, small_dir):
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet").select(
        "doc_id", "text", "lang"
    )
    known_text = (
        docs_df.filter("length(text) > 1000").orderBy("doc_id").first().text[:1000]
    )
    # The Italian, Finnish and gibberish samples are synthetic.
    unknown_texts = [
        "Ieri sera siamo andati al cinema con gli amici e dopo lo spettacolo abbiamo mangiato "
        "una pizza nella piazza della città vecchia.",
        "Eilen illalla menimme ystävien kanssa elokuviin ja sen jälkeen söimme pitsaa torilla.",
        *(generate_text(seed, 12) for seed in range(8)),
    ]
    mixed_texts = [
        f"{known_text} {generate_text(0, 60)}",
        f"{known_text} {generate_text(0, 150, 'абвгдеиор')}",
    ]
    rows = [
        (-1 - index, text, None, None)
        for index, text in enumerate(unknown_texts + mixed_texts)
    ]
    unlabelled_df = literal_table(spark, rows, DOCUMENTS_SCHEMA).drop("source")
    filtered_rows = corpus_pipeline.keep_known_languages(
        spark, docs_df.union(unlabelled_df), small_dir
    ).collect()
    assert sum(row.text in unknown_texts for row in filtered_rows) == 0
    assert len(filtered_rows) == docs_df.count() + len(mixed_texts)


def test_unlabelled_corpus_keeps_all_texts_with_letters(spark, corpus_dir):
    docs_df = literal_table(
        spark, [(1, "word", None, None), (2, "1", None, None)], DOCUMENTS_SCHEMA
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, corpus_dir)
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
