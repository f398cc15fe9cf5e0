"""Named queries that run each operator on the full tables in a data directory.

`documents` has `doc_id`, `text`, `lang`, `source` and `n_chars`; `benchmark` has `item_id` and
`text`; `labels` has `doc_id` and `quality`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    xxhash64,
)

from stationcast.llm.decontamination import find_contamination
from stationcast.llm.jaccard import jaccard_groups
from stationcast.llm.language import fit_language_identifier, identify_language
from stationcast.llm.markov import fit_randomness_model
from stationcast.llm.mixing import cyclic_weights, plan_mix
from stationcast.llm.pseudo_likelihood import fit_masked_model, score_documents
from stationcast.llm.pseudonyms import pseudonymise
from stationcast.llm.quality import apply_quality_rules, learn_quality_rules
from stationcast.llm.text_statistics import with_text_statistics
from stationcast.llm.words import word_count
from stationcast.sources.datasets import location
from stationcast.sources.scratch import materialize

SOURCE_WEIGHTS = (5, 2, 1)
LANGUAGE_FOLDS = 5
PSEUDONYM_SECRET_CONF = "spark.stationcast.pseudonym.secret"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(location(data_dir, table_name))


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text", *columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's copy count in a corpus-sized mix with source weights 5, 2, 1, ..."""
    docs = _read_documents(spark, data_dir, "source")
    doc_sizes = docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    doc_sizes = materialize(doc_sizes, "sizes")
    mix_plan = plan_mix(
        doc_sizes, cyclic_weights(doc_sizes, SOURCE_WEIGHTS), size=col("size")
    )
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which items match."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` fold (one fifth) from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % LANGUAGE_FOLDS == 0
    docs = _read_documents(spark, data_dir, "lang")
    identifier = fit_language_identifier(docs.filter(~is_held_out))
    return identify_language(docs, identifier).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood with a masked model trained on the whole corpus."""
    docs = _read_documents(spark, data_dir)
    return score_documents(docs, fit_masked_model(docs)).drop("text")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text, replacement count and replacement spans.

    The secret key is read from the `PSEUDONYM_SECRET_CONF` session config. It defaults to a digest
    of all texts, which is stable across runs and cannot be derived from the output alone.
    """
    docs = _read_documents(spark, data_dir)
    digests = [bit_xor(xxhash64(lit(salt), "doc_id", "text")) for salt in range(2)]
    secret_key = spark.conf.get(PSEUDONYM_SECRET_CONF, None) or str(
        tuple(docs.agg(*digests).first())
    )
    return pseudonymise(docs, secret_key.encode()).select(
        "doc_id",
        "text",
        size("replaced").cast("long").alias("n_replaced"),
        _format_spans(col("replaced")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and link count, using Jaccard >= 0.75 on five-word shingles."""
    return jaccard_groups(_read_documents(spark, data_dir))


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned rules."""
    statistics = with_text_statistics(_read_documents(spark, data_dir)).drop("text")
    statistics = materialize(statistics, "text-statistics")
    rules = learn_quality_rules(statistics, read_table(spark, data_dir, "labels"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return apply_quality_rules(statistics, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")
