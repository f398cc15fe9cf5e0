"""Synthetic documents and DataFrame helpers for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku ma mi mu na ni nu sa si su ta to ra ro".split(),
    "bb": "sch ein ung ber ach lich keit zu ver ge pf tz ö ä".split(),
    "cc": "ра ло ми ну ска вой ще да ко ти жи".split(),
}

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row size fields value kind count spans rate turn name draw positive bundle pattern day "
    "score n_words secrets kept shard tokens retries"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "!!! 123",
    "one",
    "é 𝒳 \x00",
    "same words",
    "same words",
]


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate deterministic text in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def create_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_partitioned_df(spark, enumerate(texts))


def create_partitioned_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with two partitions from `rows`."""
    return spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 2), schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns to `df` that expose name collisions and quoting bugs."""
    names = [name for name in (*CONFLICTING_COLUMNS, "a.b") if name not in df.columns]
    return df.select("*", *(lit("mine").alias(name) for name in names))


def collect_sorted(df: DataFrame) -> list[Row]:
    """Collect rows sorted by `doc_id`, nulls first."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is not None, row.doc_id))
