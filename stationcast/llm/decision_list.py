"""Decision list learning by sequential covering with reduced-error pruning (IREP, RIPPER).

Each rule is grown one threshold at a time on two thirds of the rows (the growing set). Trailing
thresholds that do not help on the other third (the pruning set) are pruned, and the rows that the
rule covers are removed. Each decision uses one Spark aggregation over all labelled rows; only
histograms of bounded size are collected to the driver.
"""

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    floor,
    lit,
    log2,
    nanvl,
    pmod,
    posexplode,
    signum,
    struct,
    when,
    xxhash64,
)

from stationcast.sources.scratch import materialize

# Bins are logarithmic, which suits counts and ratios of any scale.
BINS_PER_DOUBLING = 8
# Several thresholds can overfit any small set of rows, so each one after the first requires the
# support of this many positive rows in the pruning set.
MIN_SUPPORT_PER_THRESHOLD = 5


@dataclass(frozen=True)
class Threshold:
    """The predicate `feature > limit` if `above`, else `feature <= limit`. False for nulls."""

    feature: str
    above: bool
    limit: float

    def holds(self) -> Column:
        """Return the predicate as a Spark expression."""
        value = nanvl(col(self.feature).cast("double"), lit(None))
        return coalesce(
            value > self.limit if self.above else value <= self.limit, lit(False)
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.limit}"


Rule = tuple[Threshold, ...]


def covers(rule: Rule) -> Column:
    """Return a predicate that is true for rows satisfying every threshold in `rule`."""
    return reduce(operator.and_, (threshold.holds() for threshold in rule), lit(True))


@dataclass(frozen=True)
class DecisionList:
    """Rules in evaluation order. Rows that match no rule are classified as negative."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a CASE expression returning the text of the first matching rule, or null."""
        case_expr = when(lit(False), lit(""))
        for rule in self.rules:
            case_expr = case_expr.when(covers(rule), " and ".join(map(str, rule)))
        return case_expr


@dataclass(frozen=True)
class CoveringSettings:
    """Hyperparameters for sequential covering.

    A rule must cover at least `min_positives` new positive rows and `error_cost` positives per
    negative. Otherwise it is rejected and its first feature is excluded. Training stops after
    `max_failures` rejections.
    """

    max_rules: int = 12
    max_failures: int = 3
    max_thresholds: int = 4
    min_positives: int = 2
    error_cost: float = 9.0


class _Candidate(NamedTuple):
    threshold: Threshold
    p: int
    n: int
    gain: float
    gap: float


def learn_decision_list(
    df: DataFrame,
    features: Sequence[str],
    label: Column,
    split_key: Column,
    settings: CoveringSettings = CoveringSettings(),
) -> DecisionList:
    """Learn rules over numeric `features` that predict the rows where `label` is true.

    A hash of `split_key` assigns each row to the growing or pruning set. Rows with a null `label`
    are ignored, and null or NaN features satisfy no threshold. Ties between thresholds are broken
    by the widest gap, then by feature order. The list is empty unless both classes are present.
    """
    in_pruning_set = pmod(xxhash64(split_key), lit(3)) == 0
    labelled_df = df.select(
        *features, label.alias("positive"), in_pruning_set.alias("prunes")
    )
    uncovered_df = materialize(
        labelled_df.dropna(subset="positive"), "labelled-statistics"
    )
    rules, active_features = [], list(features)
    while (
        len(rules) < settings.max_rules
        and len(features) - len(active_features) < settings.max_failures
    ):
        grown_rule = active_features and _grow_rule(
            uncovered_df.filter(~col("prunes")), active_features, settings
        )
        if not grown_rule:
            break
        if rule := _prune_rule(uncovered_df, grown_rule, settings):
            rules.append(rule)
            uncovered_df = uncovered_df.filter(~covers(rule))
        else:
            active_features.remove(grown_rule[0].feature)
    return DecisionList(tuple(rules))


def _class_counts(condition: Column) -> list[Column]:
    positive = col("positive")
    return [
        count_if(condition & positive).alias("p"),
        count_if(condition & ~positive).alias("n"),
    ]


def _grow_rule(
    df: DataFrame, features: Sequence[str], settings: CoveringSettings
) -> Rule:
    """Greedily add thresholds until the rule covers no negative rows.

    FOIL gain favours broad thresholds that span several kinds of positive rows. The first threshold
    is therefore chosen by cost-weighted score, which favours precision, unless that score is below
    a quarter of the positives covered by the highest-gain threshold.
    """

    def score(candidate: _Candidate) -> float:
        return candidate.p - settings.error_cost * candidate.n

    rule = ()
    while len(rule) < settings.max_thresholds:
        bins = _build_histogram(df.filter(covers(rule)), features)
        candidates = [
            candidate
            for feature_idx, feature_bins in groupby(
                bins, operator.attrgetter("feature")
            )
            for candidate in _candidate_thresholds(
                features[feature_idx], list(feature_bins)
            )
        ]
        if not candidates:
            break
        best_by_gain = max(
            candidates, key=lambda candidate: (candidate.gain, candidate.gap)
        )
        best_by_score = max(
            candidates, key=lambda candidate: (score(candidate), candidate.gap)
        )
        best = (
            best_by_score
            if not rule and 4 * score(best_by_score) >= best_by_gain.p
            else best_by_gain
        )
        rule += (best.threshold,)
        if not best.n:
            break
    return rule


def _build_histogram(df: DataFrame, features: Sequence[str]) -> list[Row]:
    """Return each feature's bins in ascending order, with their min, max and class counts."""
    values = array(*(nanvl(col(name).cast("double"), lit(None)) for name in features))
    value = col("value")
    bins = (
        df.select("positive", posexplode(values).alias("feature", "value"))
        .groupBy(
            "feature", signum(value), floor(log2(F.abs(value)) * BINS_PER_DOUBLING)
        )
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            *_class_counts(lit(True)),
        )
    )
    return sorted(bins.collect(), key=lambda row: (row.feature, row.low or 0.0))


def _candidate_thresholds(feature: str, bins: list[Row]) -> Iterator[_Candidate]:
    """Yield the thresholds between adjacent `bins` that improve precision."""
    positives = sum(b.p for b in bins)
    negatives = sum(b.n for b in bins)
    bins = [b for b in bins if b.low is not None]
    p_above = sum(b.p for b in bins)
    n_above = sum(b.n for b in bins)
    p_below = 0
    n_below = 0
    for lower, upper in pairwise(bins):
        p_below = p_below + lower.p
        n_below = n_below + lower.n
        p_above = p_above - lower.p
        n_above = n_above - lower.n
        gap = (upper.low - lower.high) / (bins[-1].high - bins[0].low)
        for above, p, n in ((True, p_above, n_above), (False, p_below, n_below)):
            if p * negatives > n * positives:
                gain = p * math.log2(p / (p + n) * (positives + negatives) / positives)
                threshold = Threshold(
                    feature, above, _rounded_midpoint(lower.high, upper.low)
                )
                yield _Candidate(threshold, p, n, gain, gap)


def _rounded_midpoint(low: float, high: float) -> float:
    """Return a value near the midpoint of [low, high) with few significant digits."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (x for x in rounded if abs(x - midpoint) < (high - low) / 4 and x < high), low
    )


def _prune_rule(df: DataFrame, grown_rule: Rule, settings: CoveringSettings) -> Rule:
    """Return the best prefix of `grown_rule` on the pruning set, or `()` if none qualifies."""
    prefixes = [grown_rule[:length] for length in range(1, len(grown_rule) + 1)]
    count_exprs = [
        array(*(struct(*_class_counts(covers(rule) & condition)) for rule in prefixes))
        for condition in (col("prunes"), lit(True))
    ]
    valid_prefixes = [
        (pruning.p - pruning.n, -len(rule), rule)
        for rule, pruning, overall in zip(prefixes, *df.agg(*count_exprs).first())
        if overall.p >= settings.min_positives
        and all(c.p >= settings.error_cost * c.n for c in (pruning, overall))
        and pruning.p >= MIN_SUPPORT_PER_THRESHOLD * (len(rule) - 1)
    ]
    return max(valid_prefixes)[2] if valid_prefixes else ()
