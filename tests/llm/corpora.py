"""Synthetic corpus builders and shared assertions for the operator tests."""

from __future__ import annotations

import os
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "data",
    "key",
    "bin",
    "before",
    "count",
    "position",
    "result",
    "fit",
    "node",
    "odd.name",
)


def make_documents(spark: SparkSession, texts, num_partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from (id, text) pairs or from plain texts, which get their index as ID."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, rows, "doc_id long, text string", num_partitions)


def table(spark: SparkSession, rows, schema: str, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame with the given schema and number of partitions."""
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, num_partitions), schema
    )


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate a string of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def get_tokenizer_path(name: str) -> str:
    """Return the path of a pretrained tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns that may collide with an operator's internal columns. Each holds its own name as a literal."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    """Assert that the ``CONFLICTING_COLUMNS`` are unchanged and that no column name is duplicated."""
    assert len(set(df.columns)) == len(df.columns)
    assert {
        tuple(row)
        for row in df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).collect()
    } == {CONFLICTING_COLUMNS}
