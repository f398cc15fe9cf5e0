"""Tests for the Jaccard similarity join and connected components against brute force."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationcast.llm.components import connected_components
from stationcast.llm.jaccard import JoinSettings, drop_near_duplicates, jaccard_groups
from stationcast.llm.prefix_tree import OrderedSet, find_similar_sets
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    create_partitioned_df,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)


def brute_force_clusters(
    texts: list[str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and 100 * len(a & b) >= threshold_pct * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    roots = list(range(len(texts)))
    for _ in texts:
        roots = [
            min([root, *(roots[j] for j in neighbours)])
            for root, neighbours in zip(roots, adjacency)
        ]
    return [
        (i, len(shingle_sets[i]), roots[i], len(adjacency[i]))
        for i in range(len(texts))
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(50)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)
    footer = generate_text(0, 40)
    long_text = generate_text(1, 30_000)
    near_duplicates = [
        apply_random_edits(generate_text(2, 100), rng.randrange(5), rng)
        for _ in range(60)
    ]
    sliding_windows = [
        " ".join(generate_text(3, 400).split()[offset : offset + 60])
        for offset in range(0, 200, 7)
    ]
    boilerplate = [f"{generate_text(10 + n, n)} {footer}" for n in range(30)]
    # Template variants that match each other, match only the base text, or match nothing.
    templates = [
        (generate_text(4, 44), 2),
        (generate_text(5, 44), 10),
        (generate_text(6, 44), 10),
    ]
    variants = [
        " ".join([text, *(f"{prefix}{k}" for k in range(num_unique_words))])
        for text, num_unique_words in templates
        for prefix in "tuv"
    ]
    boundary_cases = ["a b c d e f g", "A  b c d e f g\nh", "É b", "é b"]
    corpus = [
        *near_duplicates,
        *sliding_windows,
        *boilerplate,
        *boundary_cases,
        *EDGE_CASE_TEXTS,
        *near_duplicates[:9],
    ]
    corpus += [*variants, variants[0], variants[3], variants[6], generate_text(5, 44)]
    corpus += [
        long_text,
        apply_random_edits(long_text, 500, rng),
        apply_random_edits(long_text, 3000, rng),
    ]
    return rng.sample(corpus, len(corpus))


@pytest.mark.parametrize(
    "join",
    [
        JoinSettings(),
        JoinSettings(block_sets=7, block_elements=900, frequent_from=5),
        JoinSettings(width=2, percent=50),
    ],
    ids=["default", "hot_groups_split", "other_threshold"],
)
def test_groups_and_edge_counts_match_brute_force(spark, texts, join):
    groups_df = jaccard_groups(
        with_conflicting_columns(create_docs_df(spark, texts)), join
    )
    assert collect_sorted(groups_df) == brute_force_clusters(
        texts, join.width, join.percent
    )


@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 2)), min_size=1
    ),
    st.integers(1, 100),
)
@settings(deadline=None)
def test_prefix_tree_search_finds_all_similar_pairs(set_specs, threshold_pct):
    weights = np.array([1, 3, 1, 2, 1, 1, 5, 1])
    start_mask = np.arange(8) != 2
    sets = [
        OrderedSet(np.array(sorted(s)), weights[list(s)].sum() + num_unique)
        for s, num_unique in set_specs
    ]
    expected = set()
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            common = np.intersect1d(a.elements, b.elements)
            overlap = weights[common].sum()
            if (
                100 * overlap >= threshold_pct * (a.size + b.size - overlap)
                and start_mask[common[0]]
            ):
                expected.add((i, j))
    actual = find_similar_sets(sets, sets, weights, start_mask, threshold_pct)
    assert {(left, right) for left, matches in actual for right in matches} == expected


def test_pages_sharing_a_template_are_compared_once(spark):
    pages_df = spark.range(30_000).selectExpr(
        "id AS doc_id", f"concat('{generate_text(1, 60)} ', id) AS text"
    )
    groups_df = jaccard_groups(pages_df, JoinSettings(block_sets=2)).drop("doc_id")
    assert groups_df.groupBy(groups_df.columns).count().collect() == [
        (57, 0, 29_999, 30_000)
    ]


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    text = generate_text(1, 50)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (8, None),
        (9, ""),
    ]
    docs_df = with_conflicting_columns(create_partitioned_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[:2] for row in collect_sorted(deduplicated_df)] == [
        rows[3],
        rows[1],
        rows[4],
        rows[5],
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_docs_df(spark, [])).collect() == []


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((n, 900) for n in range(200, 300)),
        (7, 7),
        (None, 500),
    ]
    roots_df = connected_components(
        create_partitioned_df(spark, edges, "a long, b long")
    )
    expected = dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 300), 900], 200
    )
    assert dict(roots_df.collect()) == expected
