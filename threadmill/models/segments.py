"""Cluster post owners into activity segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    count,
    count_if,
    lit,
    log1p,
)

from threadmill.operators.cleaning import drop_posts_without_owner
from threadmill.operators.metrics import has_comments, is_recent
from threadmill.rules import MetricRules
from threadmill.schemas import OWNER_KEY
from threadmill.storage import checkpoint


def segment_owners_by_activity(
    posts: DataFrame, rules: MetricRules, segments: int = 5, n_init: int = 3
) -> DataFrame:
    """Return each owner's three post counts and a ``segment``, numbered from least to most active.

    k-means runs on the log-transformed counts. Many owners have identical counts, so points are deduplicated and
    weighted by their number of owners. The model with the lowest training cost across ``n_init`` runs is used.
    """
    count_exprs = {
        "total_posts": count("*"),
        "commented_posts": count_if(has_comments()),
        "posts_last_n_days": count_if(is_recent(rules)),
    }
    owners = checkpoint(
        drop_posts_without_owner(posts)
        .groupBy(*OWNER_KEY)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    features = [log1p(name) for name in count_exprs]
    weighted_points = checkpoint(
        owners.groupBy(*count_exprs)
        .count()
        .select(array_to_vector(array(*features)).alias("features"), "count")
    )
    segments = min(segments, weighted_points.count())
    if segments < 2:
        return owners.withColumn("segment", lit(0))

    models = [
        KMeans(k=segments, weightCol="count", maxIter=100, seed=seed).fit(
            weighted_points
        )
        for seed in range(n_init)
    ]
    centroids = sorted(
        min(models, key=lambda model: model.summary.trainingCost).clusterCenters(),
        key=sum,
    )
    distances = array(
        *(
            sum((x - float(c)) ** 2 for x, c in zip(features, centroid))
            for centroid in centroids
        )
    )
    return owners.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )
