"""Test PageRank and connected components against brute-force reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from tests.helpers import (
    row_multiset,
    comment,
    connect_duckdb,
    create_df,
    post,
    collect_row_counts,
    table,
)
from threadmill.operators import graph
from threadmill.plans import insights

EDGES_SCHEMA = "site string, source long, target long, weight long"


def brute_force_pagerank(edges, iterations):
    ranks = {}
    for site in {edge[0] for edge in edges}:
        site_edges = [edge[1:] for edge in edges if edge[0] == site]
        nodes, out_weights = {
            node for edge in site_edges for node in edge[:2]
        }, Counter()
        for source, _, weight in site_edges:
            out_weights[source] += weight
        site_ranks = dict.fromkeys(nodes, 1 / len(nodes))
        for _ in range(iterations):
            contributions = dict.fromkeys(
                nodes,
                sum(site_ranks[node] for node in nodes if not out_weights[node])
                / len(nodes),
            )
            for source, target, weight in site_edges:
                contributions[target] += (
                    site_ranks[source] * weight / out_weights[source]
                )
            site_ranks = {
                node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
            }
        ranks |= {(site, node): rank for node, rank in site_ranks.items()}
    return pytest.approx(ranks, rel=1e-9)


def brute_force_components(edges):
    adjacency, rows = defaultdict(set), []
    for site, source, target, *_ in edges:
        adjacency[site, source].add((site, target))
        adjacency[site, target].add((site, source))
    while adjacency:
        component, frontier = set(), {next(iter(adjacency))}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in adjacency.pop(node)
            } - component
        component_id = min(component)[1]
        rows += [(*node, component_id, len(component)) for node in component]
    return row_multiset(*rows)


def collect_ranks(ranks_df):
    return {(site, user_id): rank for site, user_id, rank in ranks_df.collect()}


def test_edges_require_two_distinct_known_users(spark):
    answer = post(2, 20, post_type=2, parent_id=1)
    post_rows = [
        post(1, 10, post_type=1),
        answer,
        answer,
        post(3, 20, post_type=2, parent_id=1),
    ]
    post_rows += [
        post(4, 10, post_type=2, parent_id=1),
        post(5, None, post_type=2, parent_id=1),
    ]
    post_rows += [
        post(6, 30, post_type=2, parent_id=2),
        post(7, 40, post_type=2, parent_id=1, site="b"),
    ]
    posts_df = table(spark, "site_posts", post_rows)
    comments_df = table(
        spark,
        "site_comments",
        [comment(1, 1, 50), comment(2, 1), comment(3, 5, 60), comment(4, 99, 70)],
    )
    assert collect_row_counts(graph.build_answer_edges(posts_df)) == row_multiset(
        ("a", 10, 20, 2)
    )
    assert set(
        collect_row_counts(graph.build_interaction_edges(posts_df, comments_df))
    ) == {("a", 10, 20), ("a", 20, 30), ("a", 10, 50)}


@pytest.mark.parametrize("iterations", [0, 7])
def test_pagerank_handles_hubs_cycles_and_dangling_nodes(
    spark, like_large_data, iterations
):
    rng = random.Random(10)
    edges = [("a", 0, n, rng.randint(1, 3)) for n in range(1, 1300)] + [
        ("a", n, -1, 1) for n in range(100, 1300)
    ]
    edges += [("a", -1, 0, 2), ("b", 0, 1, 1), ("b", 1, 0, 5), ("c", 2**40, 7, 1)]
    ranks_df = graph.compute_page_rank(
        create_df(spark, EDGES_SCHEMA, edges), iterations
    )
    assert collect_ranks(ranks_df) == brute_force_pagerank(edges, iterations)


def test_connected_components_handle_long_chains_hubs_and_ids_shared_across_sites(
    spark, like_large_data
):
    rng = random.Random(11)
    chain = rng.sample(range(-50, 5000), 300)
    edges = [("a", *pair, 1) for pair in zip(chain, chain[1:])] + [
        ("b", 2**40, n, 1) for n in range(1200)
    ]
    edges += [("c", *rng.sample(range(400), 2), 1) for _ in range(180)]
    assert collect_row_counts(
        graph.find_connected_components(create_df(spark, EDGES_SCHEMA, edges))
    ) == brute_force_components(edges)


def test_empty_graph_returns_no_rows(spark):
    assert graph.compute_page_rank(create_df(spark, EDGES_SCHEMA, []), 1).isEmpty()
    assert graph.find_connected_components(create_df(spark, EDGES_SCHEMA, [])).isEmpty()


def test_graph_plans_match_brute_force_on_sample_tables(spark, data_dir):
    connection = connect_duckdb(data_dir)
    expected_ranks = brute_force_pagerank(
        connection.sql(insights.ANSWER_LINKS_SQL).fetchall(), 20
    )
    assert (
        collect_ranks(insights.user_authority_rank(spark, data_dir)) == expected_ranks
    )
    expected_components = brute_force_components(
        connection.sql(insights.INTERACTION_LINKS_SQL).fetchall()
    )
    assert (
        collect_row_counts(insights.user_interaction_groups(spark, data_dir))
        == expected_components
    )
