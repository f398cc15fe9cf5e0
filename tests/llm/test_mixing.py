"""Tests for source mixing: hand-computed targets, sampling rate optimality and rounding."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from stationcast.llm.mixing import (
    MixSettings,
    cyclic_weights,
    expand_mix,
    plan_mix,
    allocate_budget,
)
from tests.compare import assert_same_rows
from tests.llm.texts import (
    create_partitioned_df,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

SOURCE_DOC_SCHEMA = "doc_id long, text string, source string"
WEIGHTS = {"web": 2, "books": 1, "news": 2.3, "rare": 5, None: 0.5}


@pytest.fixture(scope="module")
def sized(spark):
    rng = random.Random(0)
    source_specs = {"web": (1500, 5), "books": (200, 7), "news": (700, 4.9)}
    source_specs |= {"rare": (9, 4), None: (300, 5)}
    rows = [
        (source, int(rng.lognormvariate(log_mean, 0.8)))
        for source, (num_docs, log_mean) in source_specs.items()
        for _ in range(num_docs)
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return create_partitioned_df(
        spark, rows_with_ids, "doc_id long, source string, tokens long"
    )


@pytest.fixture(scope="module")
def planned(sized):
    return plan_mix(sized, WEIGHTS, size=col("tokens")).toArrow()


def test_budget_above_source_capacity_is_redistributed():
    # 5/8 of 1000 exceeds the first source's cap; 2/3 of the remaining 970 exceeds the second's.
    assert allocate_budget([10, 190, 800], [5, 2, 1], MixSettings()) == [30, 570, 400]
    assert allocate_budget([0, 50, 50, 20], [5, 3, 1, 0], MixSettings(budget=0.5)) == [
        0,
        45,
        15,
        0,
    ]


def test_weights_cycle_in_code_point_order(spark):
    docs_df = create_partitioned_df(
        spark,
        [(0, "", source) for source in ("b", None, "a", "é", "B", "a")],
        SOURCE_DOC_SCHEMA,
    )
    assert cyclic_weights(docs_df, (5, 2, 1)) == {
        "B": 5,
        "a": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }


def test_rates_meet_targets_with_shared_exponential_tilt(planned):
    mix_pdf, slopes = planned.to_pandas(), []
    for _, source_pdf in mix_pdf.groupby("source", dropna=False):
        assert source_pdf.rate @ source_pdf.tokens == pytest.approx(
            source_pdf.target.iloc[0], rel=1e-6
        )
        if len(uncapped_pdf := source_pdf[source_pdf.rate < 3]):
            coefficients, residuals, *_ = np.polyfit(
                np.log1p(uncapped_pdf.tokens), np.log(uncapped_pdf.rate), 1, full=True
            )
            assert residuals[0] < 1e-10
            slopes.append(coefficients[0])
    assert len(slopes) == 4 and np.ptp(slopes) < 1e-6 < abs(slopes[0])
    assert 0 < (mix_pdf[mix_pdf.source == "news"].rate == 3).mean() < 1

    def mean_log_length(rates) -> float:
        return np.average(np.log1p(mix_pdf.tokens), weights=mix_pdf.tokens * rates)

    untilted_bias = abs(
        mean_log_length(mix_pdf.target / mix_pdf.source_size) - mean_log_length(1)
    )
    assert abs(mean_log_length(mix_pdf.rate) - mean_log_length(1)) < untilted_bias / 10


def test_rounded_copies_stay_close_to_rates_and_targets(planned):
    mix_pdf = planned.to_pandas()
    assert (mix_pdf.copies - mix_pdf.rate).abs().max() < 1 and mix_pdf.copies.max() == 3
    for _, source_pdf in mix_pdf.groupby("source", dropna=False):
        assert (
            abs(source_pdf.taken.sum() - source_pdf.target.iloc[0])
            < source_pdf.tokens.median() / 2
        )
    fraction = mix_pdf.rate % 1
    rounded_up = mix_pdf.copies > mix_pdf.rate
    for mask in (fraction < 0.5, fraction >= 0.5):
        assert rounded_up[mask].mean() == pytest.approx(fraction[mask].mean(), abs=0.05)


def test_mix_is_independent_of_partitioning(sized, planned):
    assert_same_rows(
        plan_mix(sized.repartition(7), WEIGHTS, size=col("tokens")), planned
    )


def test_edge_case_rows_get_expected_copy_counts(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "empty"),
        (3, "x y", "a"),
        (3, "x y", "a"),
        (None, "z", None),
    ]
    rows += [(4, generate_text(1, 50_000), "long"), (5, "no weight", "other")]
    weights = {"a": 1, "empty": 1, None: 1, "long": 1}
    plan_df = plan_mix(
        with_conflicting_columns(create_partitioned_df(spark, rows, SOURCE_DOC_SCHEMA)),
        weights,
    ).cache()
    assert [(row.size, row.target, row.copies) for row in collect_sorted(plan_df)] == [
        (1, 3, 3),
        (0, 12, 0),
        (0, 0, 0),
        (2, 12, 3),
        (2, 12, 3),
        (50_000, 49_992, 1),
        (2, 0, 0),
    ]
    mixed_rows = expand_mix(plan_df).collect()
    assert len(mixed_rows) == 10 and {(row.turn, row["a.b"]) for row in mixed_rows} == {
        ("mine", "mine")
    }


def test_empty_input_returns_empty_mix(spark):
    assert (
        expand_mix(
            plan_mix(create_partitioned_df(spark, [], SOURCE_DOC_SCHEMA), {})
        ).collect()
        == []
    )
