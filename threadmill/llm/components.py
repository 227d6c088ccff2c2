"""Union-find on DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from threadmill.llm.corpus import store
from threadmill.storage import Location

_HOPS_PER_PASS = 3


def map_to_roots(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``root`` in ``parents``, leaving unmatched nodes unchanged."""
    root_lookup = parents.select(col("node").alias(column), col("root").alias("_next"))
    return (
        df.join(root_lookup, column, "left")
        .withColumn(column, coalesce("_next", column))
        .select(*df.columns)
    )


def compress_paths(parents: DataFrame, scratch_dir: Location) -> DataFrame:
    """Point every node of a forest directly at its root. Each pass shortens all paths by a constant factor."""
    while True:
        compressed = parents
        for _ in range(_HOPS_PER_PASS):
            compressed = map_to_roots(
                compressed.withColumn("before", col("root")), "root", parents
            )
        compressed = store(
            compressed.select(
                "node", "root", (col("root") != col("before")).alias("moved")
            ),
            scratch_dir,
        )
        parents = compressed.drop("moved")
        if compressed.filter("moved").isEmpty():
            return parents


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    return endpoints.filter(col("high") != col("low")).distinct()


def connected_components(input_edges: DataFrame, scratch_dir: Location) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own.

    ``input_edges`` has two columns of any orderable type. Each pass hooks every node to its smallest neighbour,
    compresses the paths and contracts the trees, so the number of passes is logarithmic in the component size.
    No adjacency lists are collected: hooking is an aggregation and the other steps are joins of materialized tables.
    """
    edges = store(_canonicalize_edges(input_edges), scratch_dir)
    roots = edges.toDF("node", "root").limit(0)
    while not edges.isEmpty():
        min_neighbours = store(
            edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("root")),
            scratch_dir,
        )
        parents = compress_paths(min_neighbours, scratch_dir)
        roots = map_to_roots(roots, "root", parents).unionByName(parents)
        edges = store(
            _canonicalize_edges(
                map_to_roots(map_to_roots(edges, "high", parents), "low", parents)
            ),
            scratch_dir,
        )
    return roots
