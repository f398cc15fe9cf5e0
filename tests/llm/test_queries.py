"""Tests for the named corpus queries on the sample tables."""

import hashlib
import re

import pandas as pd
import pytest

from stationcast.llm import queries, queries_sql
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def beside_documents(spark, data_root):
    """Return a query runner that asserts one row per document and joins in the source documents."""
    data_dir = data_root / "sf0.01"
    docs_pdf = pd.read_parquet(data_dir / "documents.parquet")

    def run_and_join(query) -> pd.DataFrame:
        result_pdf = query(spark, str(data_dir)).toPandas()
        assert sorted(result_pdf.doc_id) == sorted(docs_pdf.doc_id)
        return result_pdf.merge(docs_pdf, on="doc_id", suffixes=("", "_given"))

    return run_and_join


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["benchmark_overlap", "near_duplicate_groups"],
)
def test_query_matches_reference_sql(spark, small_data, query, statement):
    assert_same_rows(query(spark, small_data), run_sql(small_data, statement))


def test_quality_counts_match_sql_and_predictions_match_labels(spark, small_data):
    results = queries.evaluate_document_quality(spark, small_data).toArrow()
    expected_counts = run_sql(small_data, queries_sql.QUALITY_COUNTS)
    assert_same_rows(results.select(expected_counts.column_names), expected_counts)
    labelled_pdf = results.to_pandas().merge(
        pd.read_parquet(f"{small_data}/labels.parquet")
    )
    assert (labelled_pdf.kept == labelled_pdf.quality)[
        ~labelled_pdf.base_failed
    ].mean() > 0.95


def test_source_mix_meets_targets(beside_documents):
    mix_pdf = beside_documents(queries.source_mix)
    assert list(mix_pdf["size"]) == [
        len(text.encode().split()) for text in mix_pdf.text
    ]
    assert (mix_pdf.taken <= 3 * mix_pdf["size"]).all()
    sources_pdf = mix_pdf.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert sources_pdf.target.sum() == pytest.approx(mix_pdf["size"].sum())
    assert (
        (sources_pdf.taken - sources_pdf.target).abs() <= sources_pdf["size"] / 2
    ).all()


def test_language_predictions_are_accurate_on_held_out_documents(beside_documents):
    result_pdf = beside_documents(queries.document_languages)
    held_out_pdf = result_pdf[result_pdf.held_out]
    assert 0.1 < result_pdf.held_out.mean() < 0.3
    assert (
        held_out_pdf.lang_pred == held_out_pdf.lang
    ).mean() > 0.95 and result_pdf.rejected.mean() < 0.02


def test_every_token_of_every_document_is_scored(beside_documents):
    result_pdf = beside_documents(queries.document_likelihoods)
    token_pattern = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[!-/:-@\[-`{-~]+")
    assert list(result_pdf.n_tokens) == [
        len(token_pattern.findall(text.encode())) for text in result_pdf.text
    ]
    assert (result_pdf.log_likelihood < 0).all()


def test_all_addresses_and_long_numbers_are_pseudonymised(beside_documents):
    result_pdf = beside_documents(queries.pseudonymised_documents)
    pii_matches = result_pdf.text_given.str.findall(
        r"\d+@[\w.]+\w|\d{16}|555-\d{4}|\d+\.\d+\.\d+\.\d+"
    )
    assert (
        list(result_pdf.n_replaced) == list(pii_matches.map(len))
        and result_pdf.n_replaced.any()
    )
    assert not any(
        value in text
        for text, doc_matches in zip(result_pdf.text, pii_matches)
        for value in doc_matches
    )
    assert (
        (result_pdf.text == result_pdf.text_given) == (result_pdf.n_replaced == 0)
    ).all()
