"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), using only built-in Spark functions.

Each document has ``max_copies`` slots in the mix, each initially filled with probability 0.5. Among all distributions
that meet every source's target word count, the one closest to this prior in relative entropy is an exponential tilting
of it: the odds of filling a slot become ``exp(tilt * size)``, with one tilt per source. The tilts minimise the
convex dual

    sum over documents of max_copies * log(1 + exp(tilt * size))  -  sum over sources of tilt * target,

and are found with Newton's method. A document's sampling rate is its expected number of copies, which is then rounded.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    col,
    exp,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from threadmill.llm.corpus import (
    DOC_KEY_COLUMN,
    join_document_results,
    select_with_row_struct,
    document_key,
    store,
    deterministic_uniform,
    text_or_empty,
)
from threadmill.operators.ordered import (
    add_row_numbers,
    running_sum,
    with_running_aggregates,
)
from threadmill.operators.skew import HotKeys
from threadmill.storage import Location, temporary_scratch_dir

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_TOLERANCE = 1e-4
_MAX_NEWTON_STEPS = 60


def _assign_source_weights(
    size_histogram: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    sources = size_histogram.groupBy("origin").agg(F.sum("words").alias("source_size"))
    if isinstance(weights, Mapping):
        weight = lit(0.0)
        for source, value in weights.items():
            weight = when(
                col("origin.source").eqNullSafe(source), float(value)
            ).otherwise(weight)
        return sources.withColumn("weight", weight)
    numbered_sources, _ = add_row_numbers(
        sources.orderBy(asc_nulls_last("origin.source")), "place"
    )
    weight_array = array(*(lit(float(value)) for value in weights))
    return numbered_sources.select(
        "origin",
        "source_size",
        weight_array[(col("place") - 1) % len(weights)].alias("weight"),
    )


def _allocate_word_targets(
    sources: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess until no source exceeds its capacity."""
    capacity = col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= capacity
        remaining_words = F.sum("source_size") * total_share - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, capacity)
            ).drop("weight")
        words_per_weight = next_words_per_weight


def _sampling_rate(max_copies: int) -> Column:
    """Return a document's expected number of copies.

    Sources with a target of zero or at full capacity are special-cased, because they would need an infinite tilt.
    """
    return (
        when((col("size") == 0) | (col("target") == 0), 0.0)
        .when(col("target") >= col("source_size") * max_copies, float(max_copies))
        .otherwise(max_copies / (1 + exp(-col("tilt") * col("size"))))
    )


def _solve_tilts(
    size_histogram: DataFrame,
    sources: DataFrame,
    max_copies: int,
    scratch_dir: Location,
) -> DataFrame:
    """Add each source's ``tilt`` and ``sure_words``, the word count guaranteed by the integer parts of its rates.

    Each iteration is one aggregation. The dual's curvature is greatest at a tilt of 0, so starting there Newton's
    method never overshoots and needs no line search.
    """
    rate = _sampling_rate(max_copies)
    words = col("words")
    sources = sources.withColumn("tilt", lit(0.0))
    for _ in range(_MAX_NEWTON_STEPS):
        by_source = size_histogram.join(sources, "origin").groupBy(*sources.columns)
        dual = by_source.agg(
            (F.sum(words * rate) - col("target")).alias("gradient"),
            F.sum(words * rate * (1 - rate / max_copies) * col("size")).alias(
                "curvature"
            ),
            F.sum(words * floor(rate)).alias("sure_words"),
        )
        dual = store(dual, scratch_dir)
        if dual.filter(F.abs("gradient") > _TOLERANCE * col("target")).isEmpty():
            return dual.drop("gradient", "curvature")
        newton_step = zeroifnull(try_divide("gradient", "curvature"))
        sources = dual.withColumn("tilt", col("tilt") - newton_step).select(
            *sources.columns
        )
    raise ArithmeticError(f"the tilts did not settle in {_MAX_NEWTON_STEPS} steps")


def _round_rates_to_copies(doc_rates: DataFrame, seed: int) -> DataFrame:
    """Round sampling rates to integer ``copies`` by Pareto sampling (Rosén, 1997).

    Each source's documents are ranked randomly, favouring rates with a larger fractional part. Rates are rounded up in
    that order as long as this moves the source closer to its target. Large sources are spread over multiple tasks.
    """
    fraction = col("rate") - floor("rate")
    uniform_draw = deterministic_uniform(lit(seed), DOC_KEY_COLUMN)
    odds_ratio = try_divide(
        fraction * (1 - uniform_draw), (1 - fraction) * uniform_draw
    )
    ranked_docs = doc_rates.withColumn("place", -odds_ratio)
    running_totals = with_running_aggregates(
        ranked_docs,
        HotKeys.of(doc_rates, ["origin"]),
        ["place", DOC_KEY_COLUMN],
        {"served": running_sum(col("words"))},
    )
    fits_target = col("sure_words") + col("served") - col("words") / 2 <= col("target")
    return running_totals.withColumn(
        "copies",
        (floor("rate") + ((fraction > 0) & fits_target).cast("int")).cast("int"),
    )


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    total_share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's number of copies in a mix of ``total_share`` times the corpus word count.

    ``weights`` is either a mapping from ``source`` to weight (0 if omitted) or a list applied cyclically to the sources
    in code point order, nulls last. Adds the document's ``size`` in words, the source's ``source_size`` and ``target``,
    and the document's ``rate``, ``copies`` and sampled word count (``taken``). A source misses its target by at most
    half a document. The result is deterministic for a given input and ``seed``, regardless of partitioning.

    A null source is treated as a separate source. A text that is null or has no words gets size 0 and no copies.
    Duplicate rows all count towards the sizes and get the same number of copies. Result columns overwrite input columns
    of the same name, and an empty corpus yields an empty result.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or total_share < 0 or max_copies < 1:
        raise ValueError(
            "give weights and a share that are not negative, and allow at least one copy"
        )
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    # Wrap the source in a struct to make it a null-safe join key.
    doc_sizes = docs.select(
        document_key("source"),
        struct("source").alias("origin"),
        word_count.alias("size"),
    )
    with temporary_scratch_dir(docs.sparkSession) as scratch_dir:
        doc_sizes = store(
            doc_sizes.groupBy(DOC_KEY_COLUMN, "origin", "size").agg(
                F.sum("size").alias("words")
            ),
            scratch_dir,
        )
        # Documents with the same source and size have the same rate, so Newton's method needs only this histogram.
        size_histogram = store(
            doc_sizes.groupBy("origin", "size").agg(F.sum("words").alias("words")),
            scratch_dir,
        )
        sources = _allocate_word_targets(
            store(_assign_source_weights(size_histogram, weights), scratch_dir),
            total_share,
            max_copies,
        )
        sources = _solve_tilts(size_histogram, sources, max_copies, scratch_dir)
        doc_rates = store(
            doc_sizes.join(sources, "origin").withColumn(
                "rate", _sampling_rate(max_copies)
            ),
            scratch_dir,
        )
        plan = store(
            _round_rates_to_copies(doc_rates, seed).select(
                DOC_KEY_COLUMN, "size", "source_size", "target", "rate", "copies"
            )
        )
    return join_document_results(docs, plan, "source").withColumn(
        "taken", col("size") * col("copies")
    )


def mix_sources(
    docs: DataFrame, weights: Mapping[str | None, float] | Sequence[float], **options
) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as ``plan_mix`` specifies for the given ``options``."""
    plan = plan_mix(
        select_with_row_struct(docs, "doc_id", "text", "source"), weights, **options
    )
    return plan.select("row", explode(array_repeat(lit(0), "copies"))).select("row.*")
