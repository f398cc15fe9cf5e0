"""Test benchmark overlap detection against a brute-force n-gram search."""

import math
import random
import re

import pytest

from stationcast.llm.decontamination import (
    OverlapSettings,
    decontaminate,
    find_contamination,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    create_partitioned_df,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(
    text: str | None, items: list[tuple], limits: OverlapSettings
) -> tuple:
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        ngram_size = min(limits.window, math.ceil(limits.coverage * len(item_words)))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
            if item_words
        }
        for start in range(len(words) - ngram_size + 1):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize(
    "limits",
    [
        OverlapSettings(),
        OverlapSettings(shard_bytes=300, pass_bytes=1),
        OverlapSettings(window=12, coverage=0.5, shard_bytes=200),
    ],
    ids=["default", "several_passes", "coverage"],
)
def test_hit_counts_and_item_ids_match_brute_force(spark, limits):
    rng = random.Random(2)

    def make_random_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a ", "B, ", "é-", "a\n", "b "]) for _ in range(num_words)
        )

    items = [(i, make_random_text(rng.randint(4, 25))) for i in range(25)]
    items += [
        (30, items[0][1]),
        (30, "One!"),
        (None, "same"),
        (31, None),
        (32, "?!"),
        items[1],
    ]
    texts = [make_random_text(rng.randrange(300)) for _ in range(40)] + EDGE_CASE_TEXTS
    texts.append(f"{generate_text(1, 20_000)} {items[2][1].upper()}")
    docs_df = with_conflicting_columns(create_docs_df(spark, texts))
    results = collect_sorted(
        find_contamination(
            docs_df, create_partitioned_df(spark, items, ITEM_SCHEMA), limits
        )
    )
    assert [(row.n_words, row.n_hit, row.item_ids) for row in results] == [
        brute_force_contamination(text, items, limits) for text in texts
    ]


def test_removes_contaminated_passages_without_creating_new_matches(spark):
    benchmark_df = create_partitioned_df(
        spark, [(1, "What is the capital?"), (2, "vor nach")], ITEM_SCHEMA
    )
    contaminated_text = "Größe vor WHAT is, the capital nach dem Ende."
    rows = [
        (1, contaminated_text),
        (1, contaminated_text),
        (None, "clean"),
        (2, None),
        (3, "what is the capital"),
    ]
    docs_df = with_conflicting_columns(create_partitioned_df(spark, rows))
    cleaned_df = decontaminate(docs_df, benchmark_df)
    assert cleaned_df.columns == docs_df.columns
    expected_text = "Größe vor [removed] nach dem Ende."
    assert [row.text for row in collect_sorted(cleaned_df)] == [
        "clean",
        expected_text,
        expected_text,
        None,
    ]
    assert find_contamination(cleaned_df, benchmark_df).filter("n_hit > 0").isEmpty()


def test_handles_empty_benchmark_or_corpus(spark):
    (row,) = find_contamination(
        create_docs_df(spark, ["a b"]), create_partitioned_df(spark, [], ITEM_SCHEMA)
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.clean_text) == (2, 0, [], "a b")
    assert (
        decontaminate(
            create_docs_df(spark, []),
            create_partitioned_df(spark, [(1, "a")], ITEM_SCHEMA),
        ).collect()
        == []
    )
