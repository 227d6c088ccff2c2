"""Predict which post owners will post again within a given horizon."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    log1p,
    make_dt_interval,
    sqrt,
    when,
)

from threadmill.functions.times import time_literal
from threadmill.models.logistic import fit_logistic_regression
from threadmill.operators.metrics import has_comments
from threadmill.schemas import OWNER_KEY

_LOOK_BACK_DAYS = (30, 120, 365)
_SECONDS_PER_DAY = 86_400


def _build_owner_snapshots(
    posts: DataFrame, cutoffs: Sequence[datetime], horizon_days: int
) -> DataFrame:
    """Build point-in-time features and the ``returned`` label for each cutoff and owner who posted before it."""
    created_at = col("created_at")
    cutoff = col("cutoff")
    age_in_days = when(
        created_at < cutoff, (cutoff - created_at).cast("bigint") / _SECONDS_PER_DAY
    )
    returned = (created_at >= cutoff) & (
        created_at < cutoff + make_dt_interval(lit(horizon_days))
    )
    return (
        posts.dropna(subset=["owner_id", "created_at"])
        .withColumn("cutoff", explode(array(*map(time_literal, cutoffs))))
        .groupBy(*OWNER_KEY, cutoff)
        .agg(
            bool_or(returned).alias("returned"),
            F.min(age_in_days).alias("days_since_last"),
            F.max(age_in_days).alias("days_since_first"),
            count(age_in_days).alias("n_posts"),
            count(when(has_comments(), age_in_days)).alias("n_commented"),
            *(
                count_if(age_in_days < n).alias(f"n_within_{n}")
                for n in _LOOK_BACK_DAYS
            ),
        )
        .filter(col("n_posts") > 0)
    )


def predict_returns(
    posts: DataFrame, cutoff: datetime, horizon_days: int, training_periods: int = 3
) -> DataFrame:
    """Predict the ``probability`` that each owner known at ``cutoff`` posts again within ``horizon_days``.

    The actual outcome is included as ``returned``. To avoid data leakage, the model is trained on periods of the
    same length that end by ``cutoff``.
    """
    training_cutoffs = [
        cutoff - timedelta(days=horizon_days * period)
        for period in range(1, training_periods + 1)
    ]
    count_columns = [
        "n_posts",
        "n_commented",
        *(f"n_within_{n}" for n in _LOOK_BACK_DAYS),
    ]
    features = [
        sqrt("days_since_last"),
        *map(log1p, ["days_since_last", "days_since_first", *count_columns]),
    ]
    probability = fit_logistic_regression(
        _build_owner_snapshots(posts, training_cutoffs, horizon_days),
        features,
        col("returned"),
    )
    return _build_owner_snapshots(posts, [cutoff], horizon_days).select(
        *OWNER_KEY, "returned", probability.alias("probability")
    )
