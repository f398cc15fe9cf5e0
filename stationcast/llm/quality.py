"""Filter documents by quality using two fixed rules and a decision list learned from labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stationcast.llm.decision_list import (
    CoveringSettings,
    DecisionList,
    learn_decision_list,
)
from stationcast.llm.text_statistics import RATIOS

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Exclude the feature the fixed rules already check. This forces the learner to use other signals
# from repetitive documents, which also catch low-quality texts too short to contain repetition.
FEATURES = tuple(name for name in RATIOS if name != "repeat_word_share")


def fails_base_rules() -> Column:
    """Return whether a text has too few words, or too many words in repeated n-grams."""
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def learn_quality_rules(
    statistics: DataFrame,
    labels: DataFrame,
    settings: CoveringSettings = CoveringSettings(),
) -> DecisionList:
    """Learn rejection rules from all labelled documents with at least `MIN_WORDS` words.

    `statistics` is the output of `with_text_statistics`. `labels` assigns a subset of its `doc_id`s
    a `quality` of 0 (poor) or 1 (good). Rows with a null ID or quality are ignored, and duplicate
    labels count each time. Unless both classes are present, the learned rules reject nothing.
    """
    examples = statistics.filter(col("n_words") >= MIN_WORDS).select(
        "doc_id", *FEATURES
    )
    labelled = examples.join(labels.select("doc_id", "quality"), "doc_id")
    return learn_decision_list(
        labelled, FEATURES, col("quality") == 0, col("doc_id"), settings
    )


def apply_quality_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add `base_failed`, `kept` and `rejected_by` (the first matching learned rule).

    Each row is evaluated on its own text, regardless of length, ID or duplicates. Null and empty
    texts fail the minimum word count, and values exactly at a fixed threshold pass. Empty input
    returns no rows.
    """
    rejected_by = rules.first_match()
    return statistics.withColumns(
        {
            "base_failed": fails_base_rules(),
            "kept": ~fails_base_rules() & rejected_by.isNull(),
            "rejected_by": rejected_by,
        }
    )
