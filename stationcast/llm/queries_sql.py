"""DuckDB SQL reference implementations of the exactly specified corpus query outputs."""

import string

_LOWER = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_SPACED_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_WORDS = f"regexp_extract_all(coalesce(text, ''), {_SPACED_WORD_PATTERN})"


def _runs(table: str, key: str, words_expr: str, ngram_size: int) -> str:
    """Build a subquery with the n-gram (`run`) at each position (`place`) and word count (`n`)."""
    return f"""(
        select {key}, n, place, list(word) over (
            partition by {key} order by place rows between current row and {ngram_size - 1} following
        ) as run
        from (
            select {key}, len(w) as n, unnest(w) as word, unnest(range(len(w))) as place
            from (select {key}, {words_expr} as w from {table})
        )
    )"""


_NORMALISED_WORDS = f"regexp_extract_all({_LOWER}, {_ALPHANUMERIC_PATTERN})"

BENCHMARK_OVERLAP = f"""
with windows as (
    select item_id, run from {_runs("benchmark", "item_id", _NORMALISED_WORDS, 10)}
    where len(run) = least(n, 10)
), beginnings as (
    select doc_id, place, run[1:width] as run
    from {_runs("documents", "doc_id", _NORMALISED_WORDS, 10)}
    join (select distinct len(run) as width from windows) on width <= len(run)
), hits as (
    select doc_id, item_id::varchar as item, place + unnest(range(len(run))) as place
    from beginnings join windows using (run)
), found as (
    select doc_id, count(distinct place) as n_hit, list_sort(list(distinct item)) as items
    from hits group by doc_id
)
select doc_id, len({_NORMALISED_WORDS}) as n_words, coalesce(n_hit, 0) as n_hit,
       coalesce(len(items), 0) as n_items,
       sha256(coalesce(array_to_string(items, ','), '')) as items_sha256,
       n_hit is not null as contaminated
from documents left join found using (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
with recursive shingles as (
    select distinct doc_id, array_to_string(run, ' ') as shingle
    from {_runs("documents", "doc_id", f"regexp_extract_all({_LOWER}, {_SPACED_WORD_PATTERN})", 5)}
    where len(run) = least(n, 5)
), sizes as (
    select doc_id, count(shingle) as n from documents left join shingles using (doc_id) group by 1
), common as (
    select a.doc_id as one, b.doc_id as other, count(*) as shared
    from shingles a join shingles b on a.shingle = b.shingle and a.doc_id <> b.doc_id group by 1, 2
), links as (
    select one, other from common join sizes a on a.doc_id = one join sizes b on b.doc_id = other
    where 100 * shared >= 75 * (a.n + b.n - shared)
), reached(doc_id, target) as (
    select doc_id, doc_id from documents
    union
    select doc_id, other from reached join links on target = one
)
select doc_id, n as n_shingles, min(target) as component_id,
       (select count(*) from links where one = doc_id) as n_links
from sizes join reached using (doc_id) group by doc_id, n
"""

QUALITY_COUNTS = f"""
with repeats as (
    select doc_id, place from {_runs("documents", "doc_id", _WORDS, 5)} where len(run) = 5
    qualify count(*) over (partition by doc_id, run) > 1
), covered as (
    select doc_id, count(distinct word) as n
    from (select doc_id, place + unnest(range(5)) as word from repeats) group by doc_id
), split as (
    select doc_id, coalesce(text, '') as text, {_WORDS} as words,
           regexp_extract_all(coalesce(text, ''), '[^\\n]*' || {_SPACED_WORD_PATTERN} || '[^\\n]*') as lines
    from documents
)
select doc_id, len(words) as n_words,
       coalesce(length(array_to_string(words, '')), 0) as word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) as n_symbols,
       len(lines) - len(list_distinct(lines)) as n_dup_lines,
       coalesce(n, 0) as n_repeat_words,
       len(words) < 10 or 100 * coalesce(n, 0) > 20 * len(words) as base_failed
from split left join covered using (doc_id)
"""
