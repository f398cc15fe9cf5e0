"""Point-in-time matching of captured URLs against blocklists and allowlists.

Each list is a change log of entries with `list_name`, `pattern`, `effective_at` and an `action` of
`block`, `allow` or `remove`. A pattern is a domain with an optional path, and also matches
subdomains and subpaths. Entries and captures must use the same timestamp type.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    flatten,
    lead,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    struct,
    to_date,
    transform,
)

from stationcast.llm.frames import unpack_struct
from stationcast.sources.scratch import materialize

# In ascending precedence, to break ties between entries with the same list, pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

# Scheme and user info are optional; the capture groups are the host and the path.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
_RULE_KEY = ("list_name", "pattern")


def _extract_url_parts(url: Column, group: int, part_regex: str) -> Column:
    return regexp_extract_all(
        regexp_extract(url, _URL_PATTERN, group), lit(part_regex), 0
    )


def _host_labels(url: Column) -> Column:
    return _extract_url_parts(lower(url), 1, r"[^.*]+")


def _path_segments(url: Column) -> Column:
    return _extract_url_parts(rtrim(url), 2, r"[^/]+")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def validity_intervals(entries_df: DataFrame) -> DataFrame:
    """Return the action for each list and pattern over [`valid_from`, `valid_to`) intervals.

    An entry is valid until the next entry for the same list and pattern; `valid_to` is null if
    there is none. Patterns are normalised like URLs, and `n_labels` and `n_segments` measure their
    specificity. Duplicates and entries with a null, no host or an unknown action are ignored.
    """
    labels = _host_labels(col("pattern"))
    segments = _path_segments(col("pattern"))
    actions = lit(list(ACTIONS))
    events_df = (
        entries_df.select(
            "list_name",
            _build_pattern(labels, segments).alias("pattern"),
            size(labels).alias("n_labels"),
            size(segments).alias("n_segments"),
            col("effective_at").alias("valid_from"),
            array_position(actions, lower("action")).alias("rank"),
        )
        .dropna()
        .filter((col("rank") > 0) & (col("n_labels") > 0))
        .groupBy(*_RULE_KEY, "n_labels", "n_segments", "valid_from")
        .agg(element_at(actions, F.max("rank").cast("int")).alias("action"))
        .withColumn("day", to_date("valid_from"))
    )
    # Find the next entry within the day first, then across days. This avoids skew from putting the
    # full history of a frequently updated pattern in one window partition.
    days_df = events_df.groupBy(*_RULE_KEY, "day").agg(
        F.min("valid_from").alias("first")
    )
    next_across_days = lead("first").over(Window.partitionBy(*_RULE_KEY).orderBy("day"))
    next_within_day = lead("valid_from").over(
        Window.partitionBy(*_RULE_KEY, "day").orderBy("valid_from")
    )
    return (
        events_df.join(
            days_df.select(*_RULE_KEY, "day", next_across_days.alias("later")),
            [*_RULE_KEY, "day"],
        )
        .withColumn("valid_to", coalesce(next_within_day, "later"))
        .filter(col("action") != "remove")
        .select(
            *_RULE_KEY, "action", "valid_from", "valid_to", "n_labels", "n_segments"
        )
    )


def flag_blocked_captures(captures_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Add a `blocked` flag as of fetch time to `captures_df` (`url`, `fetched_at`), along with the
    `list_name`, `pattern` and `listed_since` of the highest-priority matching entry.

    Matching ignores scheme, user info, port, query, fragment and host case. Active entries are
    ranked by longest host, then longest path, then block before allow, then list name. Captures
    with no matching entry, or with a null or invalid URL or timestamp, are not blocked. Duplicate
    captures get the same result, long URLs are matched without truncation, and either input may
    be empty.
    """
    intervals_df = materialize(validity_intervals(entries_df), "list-intervals")
    matches_df = materialize(
        _match_url_patterns(captures_df, intervals_df), "url-probes"
    )

    fetched_at = col("fetched_at")
    is_active = (fetched_at >= col("valid_from")) & coalesce(
        fetched_at < col("valid_to"), lit(True)
    )
    priority_key = struct(
        (-col("n_labels")).alias("fewer_labels"),
        (-col("n_segments")).alias("fewer_segments"),
        (col("action") == "allow").alias("allowed"),
        *_RULE_KEY,
        col("valid_from").alias("listed_since"),
    )
    decisions_df = (
        matches_df.join(
            _expand_intervals_by_day(intervals_df, matches_df), ["pattern", "day"]
        )
        .filter(is_active)
        .groupBy("url", "fetched_at")
        .agg(F.min(priority_key).alias("entry"))
        .select("url", "fetched_at", "entry.*")
    )
    flagged_df = (
        captures_df.select("url", "fetched_at", struct("*").alias("row"))
        .join(materialize(decisions_df, "url-verdicts"), ["url", "fetched_at"], "left")
        .withColumn("blocked", coalesce(~col("allowed"), lit(False)))
    )
    return unpack_struct(flagged_df, "row", ["blocked", *_RULE_KEY, "listed_since"])


def _match_url_patterns(captures_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Return one row per capture and listed pattern matching its URL, with the fetch date."""
    max_depths = intervals_df.agg(F.max("n_labels"), F.max("n_segments")).first()
    labels = col("labels")
    segments = col("segments")
    # Cap candidate patterns at the maximum listed depth to bound the work per URL.
    host_depths = sequence(lit(1), least(size(labels), lit(max_depths[0] or 1)))
    path_depths = sequence(lit(0), least(size(segments), lit(max_depths[1] or 0)))

    def build_candidates(n_labels: Column) -> Column:
        host = F.slice(labels, -n_labels, n_labels)
        return transform(
            path_depths, lambda depth: _build_pattern(host, F.slice(segments, 1, depth))
        )

    return (
        captures_df.select("url", "fetched_at")
        .dropna()
        .withColumns(
            {"labels": _host_labels(col("url")), "segments": _path_segments(col("url"))}
        )
        .filter(size(labels) > 0)
        .select(
            "url",
            "fetched_at",
            to_date("fetched_at").alias("day"),
            explode(flatten(transform(host_depths, build_candidates))).alias("pattern"),
        )
        .join(intervals_df.select("pattern"), "pattern", "left_semi")
    )


def _expand_intervals_by_day(
    intervals_df: DataFrame, matches_df: DataFrame
) -> DataFrame:
    """Expand each interval to one row per day in its range on which a matching URL was fetched.

    This turns the as-of join into an equi-join, so Spark can split skewed hosts and each capture
    joins only to entries for its own day. At most one interval per list and pattern crosses each
    midnight, so the number of days bounds both sides of the range join here.
    """
    start_date = to_date("valid_from")
    end_date = to_date("valid_to")
    day = col("day")
    is_single_day = start_date.eqNullSafe(end_date)
    multi_day_df = (
        intervals_df.filter(~is_single_day)
        .join(matches_df.select("pattern", "day").distinct(), "pattern")
        .filter(day.between(start_date, coalesce(end_date, day)))
    )
    return materialize(
        multi_day_df.unionByName(
            intervals_df.filter(is_single_day).withColumn("day", start_date)
        ),
        "list-days",
    )
