"""Helpers for building small test corpora. All text is synthetic."""

import random
import string

import pyarrow as pa
from pyspark.sql.functions import create_map, lit

# Column names that the operators use internally, plus two that need quoting or can't be hashed.
CONFLICTING_COLUMN_NAMES = (
    "line lines place document _document _removed fingerprint component content claim row words "
    "found score language deduplicated contamination _contamination count total col pos a.b"
).split()


def documents(spark, rows, n_partitions=3):
    """Create a DataFrame from `(doc_id, text)` pairs, or from texts with their index as the ID."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
            "text": pa.array([text for _, text in pairs], pa.string()),
        }
    )
    return spark.createDataFrame(table).repartition(n_partitions)


def with_conflicting_columns(df):
    extra_columns = {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns(
        {**extra_columns, "tags": create_map(lit("kind"), lit("web"))}
    )


def assert_conflicting_columns_preserved(row):
    assert [row[name] for name in CONFLICTING_COLUMN_NAMES] == [
        f"own {name}" for name in CONFLICTING_COLUMN_NAMES
    ]


def generate_text(seed, n_words, alphabet=string.ascii_lowercase):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def to_sorted_tuples(rows):
    return sorted((tuple(row) for row in rows), key=repr)
