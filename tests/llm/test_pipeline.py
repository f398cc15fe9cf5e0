"""Per-stage and end-to-end tests for the corpus pipeline with injected test cases."""

import pytest

import corpus_pipeline
from stationcast.llm.queries import read_table
from stationcast.sources.scratch import materialize
from tests.llm.texts import (
    create_partitioned_df,
    generate_text,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = generate_text(500, 15)
CLEAN_TEXTS = {n: generate_text(n, 60 + n) for n in range(120)}
# The foreign-language text, benchmark contamination and credential are synthetic.
INJECTED_TEXTS = {
    200: None,
    201: "",
    202: "Whoever wrote these lines knew nothing of the language of the others.",
    203: CLEAN_TEXTS[7],
    204: f"{CLEAN_TEXTS[8]} kami",
    205: f"{generate_text(501, 80)} {BENCHMARK_TEXT}",
    206: BENCHMARK_TEXT,
    207: f"{generate_text(502, 300)} token=hunter22",
    208: generate_text(503, 40_000),
}


def write_input_tables(spark, data_dir, texts: dict) -> str:
    rows = [
        (
            doc_id,
            text,
            "aa" if doc_id in CLEAN_TEXTS else None,
            ["x", "y", None][doc_id % 3],
            text and len(text) or 0,
        )
        for doc_id, text in texts.items()
    ]
    docs_df = with_conflicting_columns(
        create_partitioned_df(spark, rows + rows[:1], DOCUMENT_SCHEMA)
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_partitioned_df(
        spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_changes_only_targeted_documents(spark, tmp_path):
    data_dir = write_input_tables(spark, tmp_path, CLEAN_TEXTS | INJECTED_TEXTS)
    dropped_by_stage = [{200, 201, 202}, {203, 204}, {206}, set()]
    decontaminated = f"{generate_text(501, 80)} [removed]"
    redacted = f"{generate_text(502, 300)} token=[secret]"
    updates_by_stage = [{}, {}, {205: decontaminated}, {207: redacted}]
    docs_df, expected = (
        read_table(spark, data_dir, "documents"),
        CLEAN_TEXTS | INJECTED_TEXTS,
    )
    for (name, stage), dropped_ids, updates in zip(
        corpus_pipeline.STAGES, dropped_by_stage, updates_by_stage
    ):
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir), name)
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        } | updates
        assert docs_df.dtypes == input_df.dtypes
        assert {row.doc_id: row.text for row in docs_df.collect()} == expected
    assert docs_df.where("n_chars = length(text)").count() == len(expected)

    mix_pdf = corpus_pipeline.mix_sources(spark, docs_df, data_dir).toPandas()
    word_counts_pdf = mix_pdf.groupby("source", dropna=False).agg(
        {"size": "sum", "source_size": "max"}
    )
    assert word_counts_pdf["size"]["x"] == 3 * word_counts_pdf.source_size["x"]
    assert not mix_pdf.duplicated(["doc_id", "copy_no"]).any()


def test_sample_mix_size_matches_total_source_size(spark, small_data):
    mix_pdf = corpus_pipeline.run(spark, small_data).toPandas()
    budget = mix_pdf.groupby("source").source_size.max().sum()
    assert mix_pdf["size"].sum() == pytest.approx(budget, rel=0.05)
    assert (
        mix_pdf.groupby("text").doc_id.nunique().max() == 1
        and mix_pdf.copy_no.max() <= 3
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, {})).collect()
        == []
    )
