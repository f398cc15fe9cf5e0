"""Resample sources to target mixture weights, using only DataFrame functions.

Weights are converted to token targets, entropy balancing derives a sampling rate for each document,
and order sampling rounds the rates to copy counts. The text column is never shuffled.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    from_json,
    inline,
    lit,
    log,
    log1p,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from stationcast.llm.entropy_balancing import fit_entropy_balancing
from stationcast.llm.frames import collect_at_most, prefix_scan, uniform, unpack_struct
from stationcast.llm.words import word_count
from stationcast.sources.scratch import materialize

MAX_SOURCES = 100_000
# Number of documents past the cutoff to consider when filling the rest of a source's target.
MAX_FILL_CANDIDATES = 256


@dataclass(frozen=True)
class MixSettings:
    """`budget` is a multiple of the corpus token count; `max_copies` caps copies per document."""

    budget: float = 1.0
    max_copies: int = 3
    seed: int = 0


def cyclic_weights(
    docs: DataFrame, pattern: Sequence[float]
) -> dict[str | None, float]:
    """Assign weights by cycling `pattern` over the sources in code point order, nulls last."""
    sources = collect_at_most(docs.select("source").distinct(), MAX_SOURCES, "sources")
    return dict(
        zip(
            (row.source for row in sorted(sources, key=_source_sort_key)),
            cycle(pattern),
        )
    )


def allocate_budget(
    sizes: Sequence[int], weights: Sequence[float], settings: MixSettings
) -> list[float]:
    """Split the token budget across sources by weight, capping each at `max_copies` times its
    size. Any excess over a cap is redistributed to the other sources, also by weight.
    """
    targets = [0.0] * len(sizes)
    positive_weights = {
        idx: Fraction(weight) for idx, weight in enumerate(weights) if weight > 0
    }
    tokens_left = Fraction(settings.budget) * sum(sizes)
    weight_left = sum(positive_weights.values())
    for idx in sorted(
        positive_weights, key=lambda idx: sizes[idx] / positive_weights[idx]
    ):
        share = tokens_left * positive_weights[idx] / weight_left
        target = min(share, settings.max_copies * sizes[idx])
        tokens_left = tokens_left - target
        weight_left = weight_left - positive_weights[idx]
        targets[idx] = float(target)
    return targets


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    settings: MixSettings = MixSettings(),
    size: Column | None = None,
) -> DataFrame:
    """Add `size`, `source_size`, `target`, `rate`, `copies` and `taken` (tokens across all copies).

    `size` is a document's token count and defaults to its word count. The sampling rates meet every
    source's target and are tilted by document length to preserve the corpus's mean log length,
    which reweighting would otherwise shift. `copies` is the rate rounded down or up so that each
    source is within half a document of its target. It is deterministic given the rows and the seed.

    Null is treated as a regular source, and sources without a weight get no copies. A null or empty
    text has size 0 and no copies. Rows with the same id (even if null), source and size are rounded
    together as one document. Texts are never truncated. Empty input returns no rows.
    """
    size = (
        word_count(col("text")) if size is None else coalesce(size.cast("long"), lit(0))
    )
    rows = docs.select("doc_id", "source", size.alias("size"), struct("*").alias("row"))
    doc_sizes = materialize(rows.drop("row"), "document-sizes")

    log_length = log1p("size")
    moments = [
        F.sum(col("size") * log_length**power).alias(f"moment{power}")
        for power in (1, 2)
    ]
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("size"), count("*"), *moments
    )
    sources = sorted(
        collect_at_most(totals, MAX_SOURCES, "sources"), key=_source_sort_key
    )
    sizes = [source.size for source in sources]
    targets = allocate_budget(
        sizes, [weights.get(source.source, 0) for source in sources], settings
    )
    source_table = _build_source_table(docs, sources, targets)

    def join_source_table(df: DataFrame) -> DataFrame:
        return df.join(broadcast(source_table), col("source").eqNullSafe(col("name")))

    covariates = [_standardise_length(log_length, sources)]
    strata = (
        join_source_table(doc_sizes)
        .groupBy("source_no", "size")
        .agg(F.sum("size").alias("tokens"))
    )
    rate_model = fit_entropy_balancing(
        materialize(strata, "size-cells"),
        covariates,
        sizes,
        targets,
        settings.max_copies,
    )

    def with_sampling_columns(df: DataFrame) -> DataFrame:
        rate = F.round(rate_model.rate(col("source_no"), covariates), 9)
        return (
            join_source_table(df)
            .withColumn("rate", rate)
            .withColumn("turn", _rounding_priority(settings.seed))
        )

    bucket_width = 4 / math.sqrt(max((source[2] for source in sources), default=1))
    rounding_plan = _plan_rounding(with_sampling_columns(doc_sizes), bucket_width)
    priority = col("turn")
    is_rounded_up = (priority < col("cut")) | array_contains("fillers", priority)
    copies = floor("rate") + coalesce(is_rounded_up.cast("long"), lit(0))
    mix_plan = (
        with_sampling_columns(rows)
        .join(broadcast(rounding_plan), "source_no", "left")
        .withColumn("copies", when(col("size") > 0, copies).otherwise(0))
        .withColumn("taken", col("copies") * col("size"))
    )
    return unpack_struct(
        mix_plan, "row", ["size", "source_size", "target", "rate", "copies", "taken"]
    )


def expand_mix(mix_plan: DataFrame) -> DataFrame:
    """Explode the output of `plan_mix` into one row per copy, numbered from 1 in `copy_no`."""
    selected_docs = mix_plan.filter(col("copies") > 0)
    return selected_docs.withColumn("copy_no", explode(sequence(lit(1), col("copies"))))


def _source_sort_key(source: Row) -> tuple:
    return source.source is None, source.source or ""


def _build_source_table(
    docs: DataFrame, sources: list[Row], targets: list[float]
) -> DataFrame:
    """Build a lookup table with one row per source, so at most `MAX_SOURCES` rows."""
    records = [
        {
            "source_no": idx,
            "name": source.source,
            "source_size": source.size,
            "target": target,
        }
        for idx, (source, target) in enumerate(zip(sources, targets))
    ]
    schema = (
        "array<struct<source_no: int, name: string, source_size: long, target: double>>"
    )
    one_row = docs.sparkSession.range(1, numPartitions=1)
    return one_row.select(inline(from_json(lit(json.dumps(records)), schema)))


def _standardise_length(log_length: Column, sources: list[Row]) -> Column:
    total_tokens = max(sum(source.size for source in sources), 1)
    mean = math.fsum(source.moment1 for source in sources) / total_tokens
    variance = math.fsum(source.moment2 for source in sources) / total_tokens - mean**2
    return (log_length - round(mean, 9)) / round(math.sqrt(max(variance, 1e-4)), 9)


def _rounding_priority(seed: int) -> Column:
    """Return a document's priority for rounding up, using Pareto order sampling (Rosén, 1997).

    Lower values round up first, and are more likely the larger the fractional part of the rate.
    The priority is null if the rate is an integer.
    """
    draw = uniform(col("doc_id"), col("size"), lit(seed))
    fraction = col("rate") % 1
    odds = try_divide(draw * (1 - fraction), (1 - draw) * fraction)
    return when(col("size") > 0, log(odds))


def _plan_rounding(doc_rates: DataFrame, bucket_width: float) -> DataFrame:
    """Select the documents to round up in each source.

    All priorities below `cut` round up, as do those in `fillers`, which fill the remaining gap.
    """
    base_tokens = F.sum(floor("rate") * col("size"))
    shortfalls = doc_rates.groupBy("source_no").agg(
        (F.max("target") - base_tokens).alias("wanted"),
        (F.max("size") + MAX_FILL_CANDIDATES * F.sum("size") / count("*")).alias(
            "reach"
        ),
    )
    priority_sizes = (
        doc_rates.groupBy("source_no", "turn").agg(F.sum("size").alias("size")).dropna()
    )
    priority_sizes = prefix_scan(
        priority_sizes, "source_no", "turn", bucket_width, sums={"before": "size"}
    )
    rank = row_number().over(Window.partitionBy("source_no").orderBy("turn"))
    candidates = (
        priority_sizes.join(broadcast(shortfalls), "source_no")
        .withColumn("gap", col("wanted") - col("before"))
        # Rank only the documents just past the cutoff, to avoid sorting the rest of a large source.
        .filter((col("size") > col("gap")) & (col("gap") > -col("reach")))
        .withColumn("place", rank)
        .filter(col("place") <= MAX_FILL_CANDIDATES)
        .groupBy("source_no")
        .agg(sort_array(collect_list(struct("turn", "size", "gap"))).alias("waiting"))
    )

    def add_if_fits(acc: Column, doc: Column) -> Column:
        gap = acc["gap"] - doc["size"]
        priorities = array_append(acc["turns"], doc["turn"])
        return when(
            gap >= 0, struct(gap.alias("gap"), priorities.alias("turns"))
        ).otherwise(acc)

    def finish(acc: Column) -> Column:
        """Add the smallest remaining document if overshooting gets closer to the target."""
        eligible = F.filter(
            "waiting",
            lambda doc: (doc["size"] < 2 * acc["gap"])
            & ~array_contains(acc["turns"], doc["turn"]),
        )
        smallest = array_min(
            transform(eligible, lambda doc: array(doc["size"], doc["turn"]))
        )
        return array_compact(array_append(acc["turns"], smallest[1]))

    first_candidate = col("waiting")[0]
    initial_acc = struct(
        first_candidate["gap"].alias("gap"),
        array().cast("array<double>").alias("turns"),
    )
    return shortfalls.join(candidates, "source_no", "left").select(
        "source_no",
        coalesce(first_candidate["turn"], lit(math.inf)).alias("cut"),
        aggregate("waiting", initial_acc, add_if_fits, finish).alias("fillers"),
    )
