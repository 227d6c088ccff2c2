"""PageRank and connected components on each site's user graph, built from answers and comments.

Both algorithms iterate with joins and aggregations. Adjacency lists are never collected, joins on high-degree
nodes are salted, and checkpoints truncate the lineage and protect against executor loss.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    isnull,
    least,
    lit,
    stack,
    when,
    zeroifnull,
)

from threadmill.operators.cleaning import drop_posts_without_owner
from threadmill.operators.skew import HotKeys, salted_join
from threadmill.schemas import ANSWER, POST_KEY, QUESTION, USER_KEY
from threadmill.storage import checkpoint

_ITERATIONS_PER_CHECKPOINT = 5


def _select_answers(posts: DataFrame) -> DataFrame:
    """Select the id, parent post and ``responder`` of each answer that has an owner."""
    return drop_posts_without_owner(posts.filter(col("post_type") == ANSWER)).select(
        "site",
        col("parent_id").alias("post_id"),
        col("owner_id").alias("responder"),
        col("post_id").alias("answer_id"),
    )


def _join_other_post_owners(responses: DataFrame, posts: DataFrame) -> DataFrame:
    """Add the post's owner_id to each response, excluding responses to the user's own posts."""
    owners = (
        drop_posts_without_owner(posts)
        .select(*POST_KEY, "owner_id")
        .dropDuplicates(POST_KEY)
    )
    with_owner = salted_join(
        responses.dropna(), owners, POST_KEY, spread_by=["responder"]
    )
    return with_owner.filter(col("owner_id") != col("responder"))


def build_answer_edges(posts: DataFrame) -> DataFrame:
    """Build edges from question owners (``source``) to answerers (``target``), with the answer count as ``weight``."""
    return (
        _join_other_post_owners(
            _select_answers(posts), posts.filter(col("post_type") == QUESTION)
        )
        .groupBy(
            "site", col("owner_id").alias("source"), col("responder").alias("target")
        )
        .agg(count_distinct("answer_id").alias("weight"))
    )


def build_interaction_edges(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Build edges from a post's owner (``source``) to each user who answered or commented on it (``target``)."""
    responses = (
        _select_answers(posts)
        .drop("answer_id")
        .union(comments.select(*POST_KEY, "user_id"))
    )
    return _join_other_post_owners(responses, posts).select(
        "site", col("owner_id").alias("source"), col("responder").alias("target")
    )


def _build_transition_matrix(edges: DataFrame, damping: float) -> DataFrame:
    """Compute the ``share`` of its rank that each ``source`` contributes to each ``target`` per PageRank iteration.

    Rank from teleportation and dangling nodes is redistributed uniformly within a site through a virtual
    teleport node (the pool), which has a null id. It holds the rank to redistribute in the next iteration, so
    whenever a user receives rank, the teleport node receives the part that will not follow that user's out-edges.
    """
    out_weights = edges.groupBy("site", "source").agg(F.sum("weight").alias("total"))
    endpoints = stack(lit(2), "source", lit(True), "target", lit(False))
    users = checkpoint(
        edges.select("site", endpoints.alias("target", "hands_on"))
        .groupBy("site", "target")
        .agg(when(bool_or("hands_on"), 1 - damping).otherwise(1.0).alias("to_pool"))
    )
    edge_transitions = salted_join(
        edges, out_weights, ["site", "source"], spread_by=["target"]
    ).select(
        "site",
        "source",
        "target",
        (damping * col("weight") / col("total")).alias("share"),
    )
    edge_transitions = salted_join(
        edge_transitions, users, ["site", "target"], spread_by=["source"]
    )
    from_teleport = salted_join(
        users, users.groupBy("site").count(), ["site"], spread_by=["target"]
    ).select(
        "site",
        lit(None).cast("bigint").alias("source"),
        "target",
        (1 / col("count")).alias("share"),
        "to_pool",
    )
    to_users = edge_transitions.unionByName(from_teleport)
    to_teleport = to_users.groupBy("site", "source").agg(
        F.sum(col("share") * col("to_pool")).alias("share")
    )
    return to_users.drop("to_pool").unionByName(to_teleport, allowMissingColumns=True)


def compute_page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank (``authority``) for each user in the graph. A site's ranks start equal and sum to 1."""

    def node_columns(id_column: str) -> list[Column]:
        return [
            zeroifnull(id_column).alias("user_id"),
            isnull(id_column).alias("is_pool"),
        ]

    transitions = checkpoint(
        _build_transition_matrix(checkpoint(edges), damping).select(
            "site", *node_columns("source"), "target", "share"
        )
    )
    hot_keys = HotKeys.of(transitions, [*USER_KEY, "is_pool"])
    salted_transitions = hot_keys.scatter(transitions, ["target"])

    # Initialise uniform ranks by distributing a rank of 1 from the teleport node.
    ranks = transitions.filter("is_pool").select(
        "site", *node_columns("target"), col("share").alias("value")
    )
    for iteration in range(1, iterations + 1):
        contributions = hot_keys.join(salted_transitions, ranks).groupBy(
            "site", *node_columns("target")
        )
        ranks = contributions.agg(F.sum(col("share") * col("value")).alias("value"))
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            ranks = checkpoint(ranks)
    return ranks.filter(~col("is_pool")).select(
        *USER_KEY, col("value").alias("authority")
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("site", "high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher-id neighbours to the minimum id among the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = salted_join(
        edges, min_neighbours, ["site", "low"], "left", spread_by=["high"]
    )
    return joined.select(
        "site", "high", coalesce("lowest", "low").alias("low")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other lower-id neighbours to that minimum."""
    joined = salted_join(
        edges, _find_min_neighbours(edges), ["site", "high"], spread_by=["low"]
    )
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(
        "site", high.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either the root of a star or a leaf connected only to its root."""
    endpoints = edges.select(
        "site",
        stack(lit(2), "high", lit(True), "low", lit(False)).alias("user_id", "tied"),
    )
    is_unconverged = bool_or("tied") & (count("*") > 1)
    return (
        endpoints.groupBy(*USER_KEY)
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each connected user with their component's ``group_id`` (its minimum user id) and ``group_size``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), until convergence. Long paths shrink geometrically rather than by one edge per step.
    """
    endpoints = ("source", "target")
    canonical_edges = input_edges.select(
        "site", greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    edges = checkpoint(canonical_edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))

    component_key = ["site", "group_id"]
    members = edges.select(
        "site", col("high").alias("user_id"), col("low").alias("group_id")
    )
    sizes = members.groupBy(*component_key).agg((count("*") + 1).alias("group_size"))
    roots = sizes.select(
        "site", col("group_id").alias("user_id"), "group_id", "group_size"
    )
    return roots.unionByName(
        salted_join(members, sizes, component_key, spread_by=["user_id"])
    )
