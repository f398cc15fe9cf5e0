"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from stationcast.llm.frames import materialize_with_cleanup


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node id in its component.

    `input_edges` has two columns of node ids. Self-loops, duplicate edges and edges with a null
    endpoint are ignored. The number of iterations is logarithmic in the longest path, and each
    iteration is materialised to shared storage.
    """
    id_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("parent")
    )
    edges = edges.filter(col("node") != col("parent"))
    while True:
        min_neighbours = materialize_with_cleanup(
            _min_neighbours(edges), "lowest-neighbours"
        )
        roots = min_neighbours.select("node", "root")
        if min_neighbours.filter(~col("settled")).isEmpty():
            return roots
        edges = materialize_with_cleanup(
            _small_star(_large_star(edges, roots)), "star-edges"
        )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's smallest parent. A node is `settled` if it is a leaf with one parent."""
    parent_nodes = edges.select(col("parent").alias("node"))
    has_single_parent = F.min("parent") == F.max("parent")
    is_leaf = count("parent") == count("*")
    return (
        edges.unionByName(parent_nodes, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.min("parent").alias("root"),
            (has_single_parent & is_leaf).alias("settled"),
        )
        .filter(col("root").isNotNull())
    )


def _large_star(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest neighbour."""
    parent_roots = roots.withColumnRenamed("node", "parent")
    new_parent = coalesce("root", "parent").alias("parent")
    return edges.join(parent_roots, "parent", "left").select("node", new_parent)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("root"))
    child = when(col("parent") == col("root"), col("node")).otherwise(col("parent"))
    return (
        edges.join(min_parents, "node")
        .select(child.alias("node"), col("root").alias("parent"))
        .distinct()
    )
