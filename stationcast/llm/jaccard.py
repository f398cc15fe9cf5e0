"""Exact Jaccard similarity self-join on word shingles, using prefix filtering and prefix trees.

1. Deduplicate identical sets into equivalence classes, each represented by its first row.
2. Sort each class's shared shingles in a global order of ascending frequency. Classes of equal size
   that differ only in their unique shingles, such as pages from one template, match the same sets.
   They have the same `shape` hash, and are deduplicated again on it.
3. Apply prefix filtering. Two similar sets have their first common element within a short prefix of
   both, so replicating each set to its prefix elements' blocking keys (`leader`) misses no match.
4. Split each key's sets into blocks. Each task joins pairs of blocks (tiles) using a prefix tree,
   and returns only link counts and a spanning forest, never the matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stationcast.llm.arrays import find_runs
from stationcast.llm.components import connected_components
from stationcast.llm.frames import broadcast_if_small, materialize_with_cleanup
from stationcast.llm.prefix_tree import OrderedSet, find_similar_sets
from stationcast.llm.shingles import find_shared_shingles
from stationcast.session import get_shuffle_partitions

_SET_COLUMNS = ("row", "first_id", "size", "copies")
_ELEMENT_COLUMNS = ("frequency", "bundle", "leader", "weight")
_TILE_KEY = ("leader", "stored_block", "probing_block")
_LINK_COLUMNS = ("row", "first_id", "root", "partners")
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class JoinSettings:
    """`width` and `percent` define a match. The rest limit task size and never affect results."""

    width: int = 5
    percent: int = 75
    block_sets: int = 512
    block_elements: int = 500_000
    frequent_from: int = 5_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")


def jaccard_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for every row of `docs`.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text's set holds its distinct
    shingles of `width` words, compared by 64-bit hash; a shorter text is a single shingle. Two rows
    are linked if their Jaccard similarity is at least `percent` (inclusive). `n_links` counts the
    other rows linked to a row, and `component_id` is the smallest id in its connected component.

    Rows with a null text or no words have no links. Rows with a null id have no links and a null
    component. Duplicate rows link to each other like any identical texts. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    sets, bundles = find_shared_shingles(docs, settings.width, settings.frequent_from)
    valid_sets = sets.dropna().withColumns(
        {"first_id": col("doc_id"), "copies": lit(1)}
    )
    classes = materialize_with_cleanup(
        _deduplicate_sets(valid_sets, "fingerprint", "size"), "set-classes"
    )
    ordered_sets = materialize_with_cleanup(
        _build_ordered_sets(classes, bundles, settings.percent), "ordered-sets"
    )
    shapes = materialize_with_cleanup(
        _deduplicate_sets(ordered_sets, "shape", "twins_link"), "twin-sets"
    )
    tiles = _assign_tiles(ordered_sets, shapes, settings)
    links = materialize_with_cleanup(
        _join_tiles(tiles, settings.percent), "linked-sets"
    )

    near_duplicates = ordered_sets.select("row", "shape").join(
        _linked_shapes(shapes, links), "shape"
    )
    internal_links = coalesce("linked_twins", "copies") - 1
    link_stats = (
        classes.join(near_duplicates, "row", "left")
        .select(
            "fingerprint",
            coalesce("root", "first_id").alias("component_id"),
            (coalesce("partners", lit(0)) + internal_links).alias("n_links"),
        )
        .filter(col("n_links") > 0)
    )
    return sets.join(link_stats, "fingerprint", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each `jaccard_groups` component, with all columns.

    Rows without links are always kept. If a retained id has several rows that link to each other,
    only the one with the smallest text is kept.
    """
    linked_docs = jaccard_groups(docs, settings).filter(col("n_links") > 0)
    is_canonical = bool_or(col("doc_id") == col("component_id"))
    id_stats = linked_docs.groupBy("doc_id").agg(
        is_canonical.alias("leads"), count("*").alias("rows")
    )
    duplicate_ids = materialize_with_cleanup(
        id_stats.filter(~col("leads") | (col("rows") > 1)), "surplus-ids"
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("doc_id"))
        return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)

    canonical_rows = filter_by_ids(duplicate_ids.filter("leads"), "left_semi")
    deduplicated = canonical_rows.groupBy("doc_id").agg(
        min_by(struct("*"), "text").alias("kept")
    )
    return filter_by_ids(duplicate_ids, "left_anti").union(
        deduplicated.select("kept.*")
    )


def _deduplicate_sets(sets: DataFrame, *key_columns: str) -> DataFrame:
    """Deduplicate `sets` on `key_columns`, keeping the first row, smallest id and total copies."""
    return sets.groupBy(*key_columns).agg(
        F.min("row").alias("row"),
        F.min("first_id").alias("first_id"),
        F.sum("copies").alias("copies"),
    )


def _linked_shapes(shapes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the component `root` and external link count (`partners`) of each linked shape.

    `linked_twins` is the shape's row count if its sets also match each other, and null otherwise.
    """
    roots = connected_components(links.select("first_id", "root"))
    link_counts = links.groupBy("row").agg(F.sum("partners").alias("partners"))
    return (
        shapes.join(link_counts, "row", "left")
        .filter(col("partners").isNotNull() | col("twins_link"))
        .join(roots, col("first_id") == col("node"), "left")
        .select(
            "shape",
            "partners",
            coalesce("root", "first_id").alias("root"),
            when(col("twins_link"), col("copies")).alias("linked_twins"),
        )
    )


def _build_ordered_sets(
    classes: DataFrame, bundles: DataFrame, percent: int
) -> DataFrame:
    """Return the classes that could have a match, with their elements and prefix blocking keys.

    An element is in the prefix if its weight plus that of all later elements meets the threshold.
    `shape` is a 128-bit hash of the set's size and shared elements, and `twins_link` indicates
    whether sets with that shape match each other.
    """
    elements = (
        bundles.repartition("row")
        .groupBy("row", "frequency", "bundle", "leader")
        .agg(F.sum("weight").alias("weight"))
        .join(classes.select(*_SET_COLUMNS), "row")
    )
    suffix_window = Window.partitionBy("row").orderBy(desc("frequency"), desc("bundle"))
    in_prefix = 100 * F.sum("weight").over(suffix_window) >= percent * col("size")
    size = col("size")
    shared_weight = F.sum("weight")
    bundle_ids = sort_array(collect_list("bundle"))
    return (
        elements.withColumn("prefix_leader", when(in_prefix, col("leader")))
        .groupBy(*_SET_COLUMNS)
        .agg(
            flatten(collect_list(array(*_ELEMENT_COLUMNS))).alias("elements"),
            collect_set("prefix_leader").alias("leaders"),
            count("*").alias("length"),
            array(xxhash64(size, bundle_ids), xxhash64(bundle_ids, size)).alias(
                "shape"
            ),
            (100 * shared_weight >= percent * (2 * size - shared_weight)).alias(
                "twins_link"
            ),
        )
        .filter(F.size("leaders") > 0)
    )


def _assign_tiles(
    ordered_sets: DataFrame, shapes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Replicate each shape's first set to every tile that includes its block, per blocking key."""
    members = ordered_sets.drop("first_id", "copies").join(shapes, "row")
    members = members.select(
        *_SET_COLUMNS, "elements", "length", explode("leaders").alias("leader")
    )
    required_blocks = greatest(
        count("*") / settings.block_sets, F.sum("length") / settings.block_elements
    )
    block_counts = members.groupBy("leader").agg(
        ceil(required_blocks).alias("blocks"), count("*").alias("n")
    )
    # Materialize so that Spark broadcasts the table if it is small and can split skewed keys if not.
    block_counts = materialize_with_cleanup(
        block_counts.filter(col("n") > 1).drop("n"), "leader-blocks"
    )
    return (
        members.join(block_counts, "leader")
        .withColumn("block", pmod(xxhash64("row"), col("blocks")))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn("stored_block", least("block", "other"))
        .withColumn("probing_block", greatest("block", "other"))
        .drop("other", "blocks", "length")
    )


def _join_tiles(tiles: DataFrame, percent: int) -> DataFrame:
    def iter_members(batch: pa.RecordBatch) -> Iterator[dict]:
        for member, elements in zip(
            batch.drop_columns("elements").to_pylist(), batch["elements"]
        ):
            yield member | {
                "elements": elements.values.to_numpy().reshape(
                    -1, len(_ELEMENT_COLUMNS)
                )
            }

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grouped = groupby(
            chain.from_iterable(map(iter_members, batches)), itemgetter(*_TILE_KEY)
        )
        links = chain.from_iterable(
            _join_tile(*key, list(tile), percent) for key, tile in grouped
        )
        for rows in batched(links, _ROWS_PER_BATCH):
            yield pa.record_batch(list(np.array(rows, np.int64).T), names=_LINK_COLUMNS)

    return (
        tiles.repartition(get_shuffle_partitions(tiles.sparkSession), *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "block")
        .mapInArrow(join_partition, ", ".join(f"{name} long" for name in _LINK_COLUMNS))
    )


def _join_tile(
    blocking_key: int,
    stored_block: int,
    probing_block: int,
    members: list[dict],
    percent: int,
) -> Iterator[tuple]:
    """Yield each linked member of a tile with its smallest reachable id and its link count.

    To avoid double counting, a pair counts only under the blocking key of its first common element.
    """
    n_stored = sum(member["block"] == stored_block for member in members)
    probe_start = 0 if stored_block == probing_block else n_stored
    if n_stored == 0 or probe_start == len(members):
        return
    sets, weights, blocking_keys = _index_elements(members)
    copies = np.array([member["copies"] for member in members])
    roots = np.array([member["first_id"] for member in members])
    link_counts = np.zeros_like(copies)

    stored_sets = sets[:n_stored]
    probe_sets = sets[probe_start:]
    for stored_idx, matches in find_similar_sets(
        stored_sets, probe_sets, weights, blocking_keys == blocking_key, percent
    ):
        matches = matches + probe_start
        matches = matches[matches > stored_idx]
        link_counts[stored_idx] += copies[matches].sum()
        link_counts[matches] += copies[stored_idx]
        if (roots[matches] != roots[stored_idx]).any():
            merged_roots = np.append(roots[matches], roots[stored_idx])
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
    for idx in np.flatnonzero(link_counts):
        yield members[idx]["row"], members[idx]["first_id"], roots[idx], link_counts[
            idx
        ]


def _index_elements(
    members: list[dict],
) -> tuple[list[OrderedSet], np.ndarray, np.ndarray]:
    """Assign element ids in global order. Return the sets and each id's weight and blocking key."""
    frequencies, bundles, blocking_keys, weights = np.concatenate(
        [m["elements"] for m in members]
    ).T
    order = np.lexsort((bundles, frequencies))
    starts, counts = find_runs(bundles[order])
    element_ids = np.empty(len(order), np.int64)
    element_ids[order] = np.repeat(np.arange(len(starts)), counts)
    ids_per_set = np.split(
        element_ids, np.cumsum([len(member["elements"]) for member in members])[:-1]
    )
    sets = [
        OrderedSet(np.sort(ids), member["size"])
        for ids, member in zip(ids_per_set, members)
    ]
    return sets, weights[order[starts]], blocking_keys[order[starts]]
