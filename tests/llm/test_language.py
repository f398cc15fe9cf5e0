"""Tests for Kneser-Ney models against the textbook recursion, and language ID on held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stationcast.llm import kneser_ney
from stationcast.llm.language import (
    LanguageSettings,
    draw_sample,
    fit_language_identifier,
    identify_language,
)
from stationcast.llm.queries import read_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_docs_df,
    create_partitioned_df,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

LABELLED_DOC_SCHEMA = "doc_id long, text string, lang string"
LANGUAGES = list(SYLLABLES)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(n, 5 + n % 150, LANGUAGES[n % 3]), LANGUAGES[n % 3])
        for n in range(300)
    ]
    rows += [
        (300, None, "dd"),
        (301, "123", "ee"),
        (302, "ka mi", None),
        (None, "ka", "aa"),
    ]
    return with_conflicting_columns(
        create_partitioned_df(spark, rows + rows[:2], LABELLED_DOC_SCHEMA)
    )


@pytest.fixture(scope="module")
def identifier(labelled):
    return fit_language_identifier(labelled)


def trigrams(text: str) -> list[str]:
    normalised = "  " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [normalised[n : n + 3] for n in range(len(normalised) - 2)]


def test_cross_entropy_matches_interpolated_recursion(spark):
    train_texts = [generate_text(1, 60), "Ka, MI! 7 öl"]
    test_texts = [generate_text(2, 9), "Ölka zu, ра?"]
    counts = {3: Counter(gram for text in train_texts for gram in trigrams(text))}
    for order in (2, 1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])

    def compute_probability(gram: str) -> float:
        if not gram:
            return 1 / kneser_ney.CODE_POINTS
        gram_counts = counts[len(gram)]
        count_of_counts = Counter(counts[len(gram)].values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 1 + 2 * (count_of_counts[2] + 1)
        )
        successor_counts = [
            n for other, n in gram_counts.items() if other[:-1] == gram[:-1]
        ]
        if not successor_counts:
            return compute_probability(gram[1:])
        backoff_term = discount * len(successor_counts) * compute_probability(gram[1:])
        return (max(gram_counts[gram] - discount, 0) + backoff_term) / sum(
            successor_counts
        )

    train_df = create_partitioned_df(
        spark, [(0, text, "aa") for text in train_texts], LABELLED_DOC_SCHEMA
    )
    (model,) = kneser_ney.fit_character_models(train_df, 3, 10_000).values()
    normalised = kneser_ney.normalise_texts(pa.array(test_texts), 3)
    expected = [
        np.mean([-math.log2(compute_probability(g)) for g in trigrams(text)])
        for text in test_texts
    ]
    assert kneser_ney.cross_entropies(normalised, [model], 3)[:, 0] == pytest.approx(
        expected
    )


def test_pruned_model_respects_size_limit_and_sums_to_one(spark):
    train_df = create_partitioned_df(
        spark, [(0, generate_text(1, 500), "aa")], LABELLED_DOC_SCHEMA
    )
    (model,) = kneser_ney.fit_character_models(train_df, 3, 60).values()
    assert 30 < len(model.grams) <= 60
    seen, unseen = " aikmnorstu", "z"
    symbols = np.array(
        [ord(c) for last_char in seen + unseen for c in f"ka{last_char}"], np.int32
    )
    trigram_texts = kneser_ney.NormalisedTexts(
        symbols, np.arange(0, len(symbols), 3), np.ones(len(seen) + 1, int)
    )
    *seen_probs, unseen_prob = (
        2 ** -kneser_ney.cross_entropies(trigram_texts, [model], 3)[:, 0]
    )
    assert sum(seen_probs) + unseen_prob * (
        kneser_ney.CODE_POINTS - len(seen)
    ) == pytest.approx(1)


def test_held_out_texts_are_identified_and_accepted(spark, identifier):
    expected_langs = [LANGUAGES[n % 3] for n in range(150)]
    texts = [
        generate_text(1000 + n, 2 + n, lang) for n, lang in enumerate(expected_langs)
    ]
    rows = collect_sorted(
        identify_language(
            with_conflicting_columns(create_docs_df(spark, texts)), identifier
        )
    )
    assert identifier.languages == LANGUAGES
    assert [row.lang_pred for row in rows] == expected_langs
    assert all(0.9 < row.score <= 1 and not row.rejected for row in rows)


def test_long_text_is_scored_without_truncation(spark, identifier):
    text = f"{generate_text(1, 100_000, 'aa')} {generate_text(2, 400_000, 'bb')}"
    assert (
        identify_language(create_docs_df(spark, [text]), identifier).first().lang_pred
        == "bb"
    )


def test_unknown_language_is_rejected_but_gets_nearest_label(spark, identifier):
    texts = [
        "The quick brown fox jumps over the lazy dog every day.",
        "吾輩は猫である。名前はまだ無い。",
    ]
    for row in identify_language(create_docs_df(spark, texts), identifier).collect():
        assert row.rejected and row.lang_pred in LANGUAGES


def generate_gibberish(lang: str) -> str:
    """Generate synthetic text by randomly sampling the characters of a language."""
    return "".join(
        random.Random(0).choices(sorted(set(generate_text(0, 99, lang))), k=600)
    )


@pytest.mark.parametrize("documents", [1, 2])
def test_rare_label_does_not_disable_rejection(spark, documents):
    rows = [(n, generate_text(n, 80), "aa") for n in range(100)]
    rows += [(100 + n, generate_text(n, 150, "bb"), "bb") for n in range(documents)]
    identifier = fit_language_identifier(
        create_partitioned_df(spark, rows, LABELLED_DOC_SCHEMA)
    )
    unknown_lang_text = "The quick brown fox jumps over the lazy dog every day."
    docs_df = create_docs_df(
        spark, [unknown_lang_text, generate_gibberish("bb"), rows[-1][1]]
    )
    predictions = [
        (r.lang_pred, r.rejected)
        for r in collect_sorted(identify_language(docs_df, identifier))
    ]
    assert predictions == [("bb", True), ("bb", True), ("bb", False)]


def test_low_resource_languages_are_calibrated_on_unseen_texts(spark):
    rows = [
        (n, generate_text(n, 80, LANGUAGES[n % 2]), LANGUAGES[n % 2]) for n in range(20)
    ]
    identifier = fit_language_identifier(
        create_partitioned_df(spark, rows, LABELLED_DOC_SCHEMA)
    )
    docs_df = create_docs_df(
        spark,
        [
            generate_text(98, 500, "aa"),
            generate_text(99, 500, "bb"),
            generate_gibberish("bb"),
        ],
    )
    predictions = collect_sorted(identify_language(docs_df, identifier))
    assert [row.rejected for row in predictions] == [False, False, True]
    assert identifier.typical == pytest.approx(
        [row.cross_entropy for row in predictions[:2]], abs=0.15
    )


def test_closely_related_language_is_rejected(spark, identifier):
    # Synthetic dialect: change the vowel in one of the sixteen syllables.
    texts = [generate_text(2000 + n, 100).replace("ta", "ti") for n in range(20)]
    assert all(
        r.rejected
        for r in identify_language(create_docs_df(spark, texts), identifier).collect()
    )


def test_language_excluded_from_training_is_rejected(spark, data_root):
    docs_df = read_table(spark, str(data_root / "sf0.01"), "documents")
    predictions_pdf = identify_language(
        docs_df, fit_language_identifier(docs_df.where("lang != 'es'"))
    ).toPandas()
    is_excluded = predictions_pdf.lang == "es"
    assert (
        predictions_pdf.rejected[is_excluded].mean() > 0.98
        and predictions_pdf.rejected[~is_excluded].mean() < 0.005
    )


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    rows = collect_sorted(
        identify_language(create_docs_df(spark, EDGE_CASE_TEXTS), identifier)
    )
    assert {row[2:] for row in rows[:4]} == {("und", 0.0, None, True)}
    assert all(row.lang_pred in LANGUAGES for row in rows[4:])
    assert rows[-1][1:] == rows[-2][1:]


def test_fit_is_independent_of_partitioning(labelled, identifier):
    refitted = fit_language_identifier(labelled.repartition(5))
    assert (refitted.margin, list(refitted.typical)) == (
        identifier.margin,
        list(identifier.typical),
    )


def test_tie_selects_first_language_and_small_sample_keeps_all_languages(spark):
    same_text_df = create_partitioned_df(
        spark,
        [(1, generate_text(1, 99), "y"), (2, generate_text(1, 99), "x")],
        LABELLED_DOC_SCHEMA,
    )
    identifier = fit_language_identifier(same_text_df, LanguageSettings(sample_bytes=1))
    rows = identify_language(same_text_df, identifier).collect()
    assert {(row.lang_pred, row.score, row.rejected) for row in rows} == {
        ("x", 0.5, False)
    }


@pytest.mark.parametrize("doc_id", [None, 7], ids=["null_ids", "one_id"])
def test_sample_size_is_independent_of_doc_ids(spark, doc_id):
    docs_df = create_partitioned_df(
        spark,
        [(doc_id, generate_text(n, 20), "aa") for n in range(3000)],
        LABELLED_DOC_SCHEMA,
    )
    sample = draw_sample(docs_df, LanguageSettings(sample_bytes=30_000)).collect()
    assert sum(len(row.text) for row in sample) == pytest.approx(30_000, rel=0.2)


def test_all_texts_are_undetermined_without_training_data(spark):
    empty_df = create_partitioned_df(spark, [], LABELLED_DOC_SCHEMA)
    identifier = fit_language_identifier(empty_df)
    assert identify_language(empty_df, identifier).collect() == []
    assert (
        identify_language(create_docs_df(spark, ["ka"]), identifier).first().lang_pred
        == "und"
    )
