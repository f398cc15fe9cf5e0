"""Text quality counts and ratios, computed using only built-in DataFrame functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from stationcast.llm.frames import with_struct_fields
from stationcast.llm.words import SPACED_WORD, spaced_words

REPEAT_WINDOW = 5

# Maps each count column to the regex for the characters it counts.
COUNTED_CHARACTERS = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
    "n_exclamations": "[!?]",
}
COUNTS = (
    "n_words",
    "word_chars",
    "n_stutters",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *COUNTED_CHARACTERS,
)
# Each ratio's (numerator, denominator). The ratios are independent of text length, so a rule
# learned from short documents also applies to long ones.
RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "stutter_share": ("n_stutters", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def with_text_statistics(docs_df: DataFrame) -> DataFrame:
    """Add the `COUNTS` and `RATIOS` columns for each full text, without a shuffle.

    Words are delimited by ASCII whitespace, blank lines are ignored, and characters are code
    points. `n_dup_lines` counts duplicates of an earlier line, `n_stutters` counts words equal to
    the previous word, and `n_repeat_words` counts words covered by a repeated 5-gram. All values
    are 0 for a null or empty text.
    """
    text = coalesce(col("text"), lit(""))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_repeat_words": _evaluate_once(
                _word_ngrams(words), _count_words_in_repeats
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
        } | {
            name: regexp_count(text, lit(regex))
            for name, regex in COUNTED_CHARACTERS.items()
        }
        return struct(*(counts[name].cast("long").alias(name) for name in COUNTS))

    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(SPACED_WORD))
    counts = _evaluate_once(
        spaced_words(text),
        lambda words: _evaluate_once(
            nonblank_lines, lambda lines: build_counts(words, lines)
        ),
    )
    ratios = {
        name: coalesce(try_divide(*terms), lit(0.0)) for name, terms in RATIOS.items()
    }
    return with_struct_fields(docs_df, counts, COUNTS).withColumns(ratios)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if it is referenced per array element."""
    return transform(array(value), func)[0]


def _word_ngrams(words: Column) -> Column:
    start_words = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))
    return transform(
        start_words, lambda _, i: concat_ws(" ", F.slice(words, i + 1, REPEAT_WINDOW))
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Count each word covered by a repeated n-gram once, sorting to make duplicates adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            neighbours = (
                get(sorted_windows, i + offset)["window"] for offset in (-1, 1)
            )
            return entry["window"].isin(*neighbours)

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(span_lengths, lit(0), lambda acc, x: acc + x)

    indexed_windows = transform(
        windows, lambda w, i: struct(w.alias("window"), i.alias("start"))
    )
    n_repeat_words = _evaluate_once(
        _evaluate_once(sort_array(indexed_windows), find_duplicate_starts),
        count_covered_words,
    )
    return when(
        size(array_distinct(windows)) < size(windows), n_repeat_words
    ).otherwise(0)
