"""Approximate aggregations using mergeable sketches, for cases where an exact result needs a large shuffle."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    date_from_unix_date,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_entries,
    percentile_approx,
    pmod,
    sequence,
    split,
    stack,
    struct,
    substring_index,
    try_element_at,
    unix_date,
)

from threadmill.functions.times import date_literal, month_start
from threadmill.operators.cleaning import drop_posts_without_owner
from threadmill.operators.skew import find_frequent_values
from threadmill.schemas import OWNER_KEY

# HyperLogLog sketches with 2 ** 13 registers: at most about 4 KB each, with a standard error near 1.2%.
HLL_LG_CONFIG_K = 13


def _build_poster_sketches(posts: DataFrame, period: Column) -> DataFrame:
    valid_posts = posts.dropna(subset=["owner_id", "created_at"])
    return valid_posts.groupBy("site", period).agg(
        hll_sketch_agg("owner_id", HLL_LG_CONFIG_K).alias("sketch")
    )


def build_monthly_poster_sketches(posts: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of post owners per site and month_start."""
    return _build_poster_sketches(
        posts, month_start(col("created_at")).alias("month_start")
    )


def estimate_posters_per_period(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate each site's distinct posters per month ('2024-03'), per year ('2024') and overall ('all')."""
    month = col("month_start").cast("string")
    periods = array(
        substring_index(month, "-", 2), substring_index(month, "-", 1), lit("all")
    )
    return (
        monthly_sketches.withColumn("period_name", explode(periods))
        .groupBy("site", "period_name")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_posters"))
    )


def estimate_rolling_posters(posts: DataFrame, end_date: date, days: int) -> DataFrame:
    """Estimate distinct posters over the trailing ``days`` days, for each site and day through ``end_date``.

    Dates are partitioned into blocks of ``days`` days. Each window is a suffix of one block plus a prefix of
    the next, so two running unions per block cover all windows, and no window partition exceeds one block.
    """
    day, block = col("day"), col("block")
    end_epoch_day = unix_date(date_literal(end_date))
    epoch_day = unix_date(col("created_at").cast("date"))
    daily_sketches = _build_poster_sketches(
        posts.filter(epoch_day <= end_epoch_day), epoch_day.alias("day")
    )
    date_spine = (
        daily_sketches.groupBy("site", (day - pmod(day, lit(days))).alias("block"))
        .agg(map_from_entries(collect_list(struct(day, "sketch"))).alias("sketches"))
        .withColumn("day", explode(sequence(block, block + days - 1)))
        .select("site", block, day, try_element_at("sketches", day).alias("sketch"))
    )
    block_window = Window.partitionBy("site", block)
    union = hll_union_agg("sketch")
    prefix_sketch = union.over(
        block_window.orderBy(day).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    )
    suffix_sketch = union.over(
        block_window.orderBy(day.desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        date_spine.select(
            "site",
            day,
            prefix_sketch.alias("up_to_day"),
            suffix_sketch.alias("after_day"),
        )
        .select(
            "site",
            stack(lit(2), day, "up_to_day", day + days, "after_day").alias(
                "day", "sketch"
            ),
        )
        .filter(day <= end_epoch_day)
        .groupBy("site", date_from_unix_date(day).alias("window_end"))
        .agg(hll_sketch_estimate(hll_union_agg("sketch", True)).alias("approx_posters"))
        .filter(col("approx_posters") > 0)
    )


def estimate_post_count_quantiles(
    posts: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Count owners per site and estimate percentiles of their post counts, within a rank error of 0.01%."""
    quantiles = percentile_approx(
        "count", [percentile / 100 for percentile in percentiles], 10_000
    )
    return (
        drop_posts_without_owner(posts)
        .groupBy(*OWNER_KEY)
        .count()
        .groupBy("site")
        .agg(
            count("*").alias("n_owners"),
            *(quantiles[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def find_frequent_posters(posts: DataFrame, share: float = 0.002) -> DataFrame:
    """Return all owners with at least ``share`` of owned posts. False positives have at least half that share."""
    owner_key = concat(col("owner_id").cast("string"), lit(":"), "site")
    key_parts = split("value", ":", 2)
    return find_frequent_values(
        drop_posts_without_owner(posts), owner_key, 0.75 * share, error=share / 27
    ).select(
        key_parts[1].alias("site"),
        key_parts[0].cast("bigint").alias("owner_id"),
        col("n_rows").alias("approx_posts"),
    )
