"""Pipeline that builds a training mix from raw documents, materializing each stage.

Each stage takes a SparkSession, the previous stage's full output and the data directory. All
stages but the last preserve the input columns, and every stage accepts an empty DataFrame.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from stationcast.llm.decontamination import decontaminate
from stationcast.llm.frames import unique_column_name
from stationcast.llm.jaccard import drop_near_duplicates
from stationcast.llm.language import fit_language_identifier, identify_language
from stationcast.llm.markov import fit_randomness_model
from stationcast.llm.mixing import cyclic_weights, expand_mix, plan_mix
from stationcast.llm.queries import SOURCE_WEIGHTS, read_table
from stationcast.llm.secret_scan import identifier_samples, redact_secrets
from stationcast.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the `lang` labels and drop documents that match no language.

    Documents whose text is null or has no letters are also dropped. Documents with a null `lang`
    are still classified by text. If every `lang` is null, only the letter check is applied.
    """
    identifier = fit_language_identifier(docs)
    if not identifier.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    classified = identify_language(
        docs.select("text", struct("*").alias("row")), identifier
    )
    return classified.filter(~col("rejected")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Repeated rows are deduplicated too. Documents with no words are never grouped and are kept.
    """
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in the `benchmark` table and drop documents with nothing left.

    Null, empty and uncontaminated texts are unchanged.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _apply_text_transform(docs, lambda df: decontaminate(df, benchmark))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder. No rows are dropped and null texts stay null."""
    model = fit_randomness_model(identifier_samples(docs))
    return _apply_text_transform(docs, lambda df: redact_secrets(df, model))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so word counts per source (nulls last) match the weights 5, 2, 1, ...

    Returns one row per copy, with `copy_no` and the `plan_mix` columns, which overwrite existing
    columns of the same name. Documents with no words are dropped.
    """
    return expand_mix(plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", cut_benchmark_passages),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the `documents` table, materializing each stage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to `docs` and update `n_chars` where the text length changed."""
    if "n_chars" not in docs.columns:
        return transform(docs)
    old_len_col = unique_column_name(docs, "length")
    length = F.length("text")
    n_chars = when(col(old_len_col) != length, length).otherwise(col("n_chars"))
    return (
        transform(docs.withColumn(old_len_col, length))
        .withColumn("n_chars", n_chars)
        .drop(old_len_col)
    )
