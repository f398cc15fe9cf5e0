"""Tests for text statistics against a Python reference, and decision lists on held-out rows."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col

from stationcast.llm.decision_list import DecisionList, Threshold, learn_decision_list
from stationcast.llm.quality import apply_quality_rules, learn_quality_rules
from stationcast.llm.text_statistics import with_text_statistics
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    create_partitioned_df,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def brute_force_quality_metrics(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(3)
    fragments = ["a ", "b ", "A ", "\n", "\r\n", "<é𝒳>\t", " "]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(80)
    ] + EDGE_CASE_TEXTS
    texts += [
        "x " * 5,
        "x " * 6,
        f"{generate_text(1, 50_000)}\n{generate_text(1, 20_000)}",
        "y " * 50_000,
    ]
    rows = collect_sorted(
        with_text_statistics(with_conflicting_columns(create_docs_df(spark, texts)))
    )
    assert [
        (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        for row in rows
    ] == [brute_force_quality_metrics(text or "") for text in texts]


def test_recovers_ground_truth_rules_from_noisy_labels(spark):
    rng = random.Random(4)
    points = [
        (n, rng.random(), rng.uniform(-50, 50), rng.random()) for n in range(4000)
    ]
    rows = [(n, a, b, c, (a > 0.6 and b <= -10) or c <= 0.1) for n, a, b, c in points]
    rows += [
        (4000, None, float("nan"), float("inf"), False),
        (4001, 0.0, 0.0, 0.5, None),
    ]
    df = create_partitioned_df(
        spark, rows, "id long, a double, b double, c double, truth boolean"
    )
    noisy_label = col("truth") != (col("id") % 25 == 0)
    model = learn_decision_list(df.filter("id >= 1000"), "abc", noisy_label, col("id"))
    assert {frozenset((t.feature, t.above) for t in rule) for rule in model.rules} == {
        frozenset({("a", True), ("b", False)}),
        frozenset({("c", False)}),
    }
    misclassified_df = df.filter("id < 1000").filter(
        model.first_match().isNotNull() != col("truth")
    )
    assert misclassified_df.count() < 25


def test_returns_name_of_first_matching_rule(spark):
    range_rule = Threshold("a", True, 1.0), Threshold("a", False, 2.0)
    rules = DecisionList((range_rule, (Threshold("a", True, 0.0),)))
    df = create_partitioned_df(
        spark, enumerate([2.0, 1.0, 0.0, None]), "doc_id long, a double"
    )
    rule_names = [
        row.rule for row in collect_sorted(df.withColumn("rule", rules.first_match()))
    ]
    assert rule_names == ["a > 1.0 and a <= 2.0", "a > 0.0", None, None]


def test_rejects_documents_resembling_low_quality_examples(spark):
    # Low-quality examples are generated by deliberately corrupting clean text.
    transforms = [str, str, str.upper, lambda text: text.replace(" ", " | ")]
    texts = [transforms[n % 4](generate_text(n, 20 + n)) for n in range(160)] + [
        generate_text(160, 30_000)
    ]
    labels = [(n, int(n % 4 < 2)) for n in range(80)] + [
        (None, 0),
        (81, None),
        (0, 1),
        (999, 0),
    ]
    stats_df = with_text_statistics(
        with_conflicting_columns(create_docs_df(spark, texts))
    )
    rules = learn_quality_rules(
        stats_df,
        with_conflicting_columns(create_partitioned_df(spark, labels, LABEL_SCHEMA)),
    )
    kept_flags = [
        row.kept for row in collect_sorted(apply_quality_rules(stats_df, rules))
    ]
    assert kept_flags == [n % 4 < 2 for n in range(161)]


def test_only_fixed_rules_apply_without_labels(spark):
    def build_text_with_repeats(num_unique_words: int) -> str:
        return "a b c d e a b c d e " + " ".join(
            f"w{n}" for n in range(num_unique_words)
        )

    texts = [
        None,
        "",
        generate_text(1, 9),
        generate_text(1, 10),
        build_text_with_repeats(39),
        build_text_with_repeats(40),
    ]
    stats_df = with_text_statistics(create_docs_df(spark, texts))
    rules = learn_quality_rules(
        stats_df, create_partitioned_df(spark, [], LABEL_SCHEMA)
    )
    kept_flags = [
        row.kept for row in collect_sorted(apply_quality_rules(stats_df, rules))
    ]
    assert kept_flags == [False, False, False, True, False, True]


def test_empty_input_returns_no_rows(spark):
    stats_df = with_text_statistics(create_docs_df(spark, []))
    rules = learn_quality_rules(
        stats_df, create_partitioned_df(spark, [(1, 0)], LABEL_SCHEMA)
    )
    assert apply_quality_rules(stats_df, rules).collect() == []


def test_discards_feature_that_fails_on_pruning_set(spark):
    in_pruning_set = "pmod(xxhash64(id), 3) = 0"
    df = spark.range(600).selectExpr(
        "id",
        "id % 10 < 2 AS poor",
        f"int(poor != ({in_pruning_set})) AS fluke",
        "int(id % 10 = 0) AS mark",
    )
    model = learn_decision_list(df, ["fluke", "mark"], col("poor"), col("id"))
    assert model.rules == ((Threshold("mark", True, 0.5),),)
