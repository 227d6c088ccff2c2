"""Plans for approximate aggregates, graph metrics and ML models, tested against brute-force results or for accuracy."""

from pyspark.sql import DataFrame, SparkSession

from threadmill.models.comment_chance import predict_comments
from threadmill.models.returning_users import predict_returns
from threadmill.models.segments import segment_owners_by_activity
from threadmill.models.tag_suggestions import suggest_tags
from threadmill.operators import graph, sketches
from threadmill.plans.shared import DEFAULT_RULES, create_scratch_table
from threadmill.rules import MetricRules
from threadmill.sources.tables import read_table, read_tables


def approx_active_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per site and month, then estimate monthly, yearly and all-time posters from the sketches alone."""
    sketch_table = create_scratch_table(spark)
    sketch_table.replace(
        sketches.build_monthly_poster_sketches(
            read_table(spark, data_dir, "site_posts")
        )
    )
    return sketches.estimate_posters_per_period(sketch_table.read())


def approx_rolling_posters(
    spark: SparkSession, data_dir: str, *, rules: MetricRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate distinct posters per site and day over a trailing 120-day window."""
    return sketches.estimate_rolling_posters(
        read_table(spark, data_dir, "site_posts"), rules.as_of.date(), rules.days
    )


def approx_post_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of posts per owner for each site."""
    return sketches.estimate_post_count_quantiles(
        read_table(spark, data_dir, "site_posts"), [50, 90, 99]
    )


def approx_heavy_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: owners with at least 0.2% of all posts, such as bots and system accounts."""
    return sketches.find_frequent_posters(
        read_table(spark, data_dir, "site_posts"), share=0.002
    )


def user_authority_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each site's users by PageRank on the asker-to-answerer graph."""
    return graph.compute_page_rank(
        graph.build_answer_edges(read_table(spark, data_dir, "site_posts")),
        iterations=20,
    )


ANSWER_LINKS_SQL = """
SELECT q.site, q.owner_id AS source, a.owner_id AS target, count(DISTINCT a.post_id) AS weight
FROM site_posts q JOIN site_posts a ON a.site = q.site AND a.parent_id = q.post_id
WHERE q.post_type = 1 AND a.post_type = 2 AND q.owner_id <> a.owner_id
GROUP BY ALL
"""


def user_interaction_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of users linked by answers and comments."""
    return graph.find_connected_components(
        graph.build_interaction_edges(
            *read_tables(spark, data_dir, "site_posts", "site_comments")
        )
    )


INTERACTION_LINKS_SQL = """
SELECT DISTINCT site, owner_id AS source, target
FROM site_posts JOIN (
    SELECT site, post_id, user_id AS target FROM site_comments
    UNION SELECT site, parent_id, owner_id FROM site_posts WHERE post_type = 2
) USING (site, post_id)
WHERE owner_id <> target
"""


def predict_user_return(
    spark: SparkSession, data_dir: str, *, rules: MetricRules = DEFAULT_RULES
) -> DataFrame:
    """Predict each owner's probability of posting again within 120 days, as of 120 days before the dump."""
    return predict_returns(
        read_table(spark, data_dir, "site_posts"), rules.cutoff, rules.days
    )


def predict_post_comments(
    spark: SparkSession, data_dir: str, *, rules: MetricRules = DEFAULT_RULES
) -> DataFrame:
    """Predict the probability that each post from the last 120 days receives comments, training on older posts."""
    return predict_comments(read_table(spark, data_dir, "site_posts"), rules.cutoff)


def cluster_users_by_activity(
    spark: SparkSession, data_dir: str, *, rules: MetricRules = DEFAULT_RULES
) -> DataFrame:
    """Cluster post owners into five activity segments."""
    return segment_owners_by_activity(
        read_table(spark, data_dir, "site_posts"), rules, segments=5
    )


def suggest_question_tags(
    spark: SparkSession, data_dir: str, *, rules: MetricRules = DEFAULT_RULES
) -> DataFrame:
    """Suggest three tags for each question from the last 120 days, training on older questions."""
    return suggest_tags(
        read_table(spark, data_dir, "site_posts"), rules.cutoff, suggestions=3
    )
