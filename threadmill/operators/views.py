"""Temporary views for analysts who work in SQL."""

from pyspark.sql import DataFrame

from threadmill.operators.cleaning import clean_posts
from threadmill.operators.metrics import get_metric_aliases, enrich_users
from threadmill.rules import MetricRules


def register_views(users: DataFrame, posts: DataFrame, rules: MetricRules) -> None:
    """Create or replace the ``users``, ``cleaned_posts`` and ``enriched_users`` temporary views."""
    cleaned = clean_posts(posts)
    enriched = enrich_users(users, cleaned, rules).withColumnsRenamed(
        get_metric_aliases(rules.days)
    )
    users.createOrReplaceTempView("users")
    cleaned.createOrReplaceTempView("cleaned_posts")
    enriched.createOrReplaceTempView("enriched_users")
