"""Mix sources by temperature sampling, using only built-in DataFrame functions.

A source's weight is its token share raised to an exponent between 0 (uniform) and 1 (proportional
to size). Its token budget is filled with full epochs over its blocks, each in a new random order,
followed by a partial epoch that stops when the budget is reached.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netcord.llm.sampling import deterministic_uniform
from netcord.operators.joins import broadcast_if_small
from netcord.operators.ordered import with_preceding_sum
from netcord.workspace import materialize, materialize_and_measure

# Each job evaluates every midpoint the next bisection steps could reach; 24 steps in total.
BISECTION_JOBS, HALVINGS_PER_JOB = 3, 8
# Prefix sums over a source's permuted blocks use range buckets, so no task processes every block.
NUM_RANGE_BUCKETS = 1024


def mix_sources(
    docs: DataFrame,
    target_entropy: float | None = None,
    max_epochs: float = 2.0,
    budget: int | None = None,
    tokens: Column | None = None,
    block_tokens: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Resample `docs(doc_id, text, source)`, emitting each row once per epoch that includes it.

    See `compute_temperature_weights` for `target_entropy`, `max_epochs` and `budget`. `tokens` is a
    document's token count and defaults to its word count. Every source ends up within half a
    document of its budget. These columns are added, replacing any of the same name: n_tokens,
    weight (of the source), epoch (zero-based), block and position. Sort by position for a training
    order that interleaves the sources evenly.

    Rows are filtered against one cutoff per source, so texts are not shuffled unless there are too
    many sources to broadcast. Null is treated as its own source. A null or empty text has zero
    tokens and is sampled with its block; sources with no tokens are dropped. Duplicate rows all
    count towards the budget and are kept or dropped together. Rows in a block share a position.
    Texts are never truncated, and empty input produces empty output.
    """
    token_count = F.regexp_count("text", F.lit(r"\S+")) if tokens is None else tokens
    hashed_docs = docs.select(
        F.struct("*").alias("document"),
        F.xxhash64(F.isnull("source"), "source").alias("source"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        F.greatest(token_count.cast("long"), F.lit(0)).alias("n_tokens"),
    )
    doc_sizes = materialize(hashed_docs.drop("document"))
    source_totals = doc_sizes.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
    sampling_plan = broadcast_if_small(
        compute_temperature_weights(
            source_totals, target_entropy, max_epochs, budget
        ).select(
            "source",
            "weight",
            F.expr("budget DIV tokens").alias("whole_passes"),
            (F.col("budget") % F.col("tokens")).alias("rest"),
            F.ceil(F.col("tokens") / block_tokens).alias("blocks"),
        )
    )
    cutoffs = broadcast_if_small(
        _find_last_epoch_cutoff(_assign_blocks(doc_sizes, sampling_plan, seed))
    )
    assigned_docs = _assign_blocks(hashed_docs, sampling_plan, seed).join(
        cutoffs, "source", "left"
    )

    in_last_epoch = F.expr("turn < last_turn OR turn = last_turn AND draw <= last_draw")
    num_epochs = F.col("whole_passes") + F.when(in_last_epoch, 1).otherwise(0)
    epochs = F.when(num_epochs > 0, F.sequence(F.lit(0), num_epochs - 1))
    source_epochs = F.col("whole_passes") + F.coalesce("last_turn", F.lit(0.0))
    position = F.try_divide(
        F.col("epoch") + _block_sort_key("epoch", seed), source_epochs
    )
    added_cols = ["n_tokens", "weight", "epoch", "block", "position"]
    passthrough_cols = [
        F.col("document")[c].alias(c)
        for c in docs.columns
        if c.lower() not in added_cols
    ]
    sampled_docs = assigned_docs.withColumn("epoch", F.explode(epochs))
    return sampled_docs.withColumn("position", position).select(
        *passthrough_cols, *added_cols
    )


def compute_temperature_weights(
    source_totals: DataFrame,
    target_entropy: float | None = None,
    max_epochs: float = 2.0,
    budget: int | None = None,
) -> DataFrame:
    """Compute (source, tokens, exponent, weight, budget) from `source_totals(source, tokens)`.

    Sources with no tokens are dropped. The exponent is lowered from 1 until the entropy of the
    weights, normalised by that of uniform weights, reaches `target_entropy`, or until a source
    would exceed `max_epochs`. The default target is three quarters of the way from the corpus
    entropy to the uniform entropy. `budget` defaults to the total token count; a budget above
    `max_epochs` times that total raises ValueError.
    """
    if target_entropy is not None and not 0 <= target_entropy <= 1:
        raise ValueError("target_entropy must lie between 0 and 1")
    sources, corpus_stats = materialize_and_measure(
        source_totals.select("source", "tokens").filter(F.col("tokens") > 0),
        count=F.count("*"),
        tokens=F.coalesce(F.sum("tokens"), F.lit(0)),
        entropy=_entropy(F.col("tokens")),
    )
    budget = corpus_stats["tokens"] if budget is None else budget
    if 0 < corpus_stats["tokens"] * max_epochs < budget:
        raise ValueError(
            f"A budget of {budget} tokens needs more than {max_epochs} epochs"
        )

    exponent = 1.0
    scale = float(corpus_stats["tokens"])
    if corpus_stats["count"] > 1:
        uniform_entropy = log(corpus_stats["count"])
        if target_entropy is None:
            target_entropy = (corpus_stats["entropy"] / uniform_entropy + 3) / 4
        limits = target_entropy * uniform_entropy, max_epochs / max(budget, 1)
        exponent, scale = _search_exponent(sources, scale, *limits)
    weight = F.pow("tokens", exponent) / scale
    source_budget = F.least(
        F.round(weight * budget), F.floor(F.col("tokens") * max_epochs)
    ).cast("long")
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget": source_budget}
    )


def _search_exponent(
    sources: DataFrame, tokens: float, max_entropy: float, max_epochs_per_token: float
) -> tuple[float, float]:
    """Return the smallest exponent within both limits, and its normalising constant."""
    low, high, scale = 0.0, 1.0, tokens
    for _ in range(BISECTION_JOBS):
        metrics = _evaluate_exponents(sources, low, high)
        for _ in range(HALVINGS_PER_JOB):
            midpoint = metrics[(low + high) / 2]
            if (
                midpoint.entropy > max_entropy
                or midpoint.epochs_per_token > max_epochs_per_token
            ):
                low = midpoint.exponent
            else:
                high, scale = midpoint.exponent, midpoint.scale
    return high, scale


def _evaluate_exponents(sources: DataFrame, low: float, high: float) -> dict:
    """Compute entropy and epoch metrics at evenly spaced exponents between `low` and `high`."""
    num_intervals = 2**HALVINGS_PER_JOB
    raw_weight = F.pow("tokens", "exponent")
    metrics = (
        sources.withColumn(
            "point", F.explode(F.sequence(F.lit(1), F.lit(num_intervals - 1)))
        )
        .withColumn("exponent", low + F.col("point") * ((high - low) / num_intervals))
        .groupBy("exponent")
        .agg(
            F.sum(raw_weight).alias("scale"),
            _entropy(raw_weight).alias("entropy"),
            (F.max(raw_weight / F.col("tokens")) / F.sum(raw_weight)).alias(
                "epochs_per_token"
            ),
        )
    )
    return {row.exponent: row for row in metrics.collect()}


def _entropy(weight: Column) -> Column:
    """Return an aggregate for the entropy of `weight`, normalised to sum to 1."""
    return F.log(F.sum(weight)) - F.sum(weight * F.log(weight)) / F.sum(weight)


def _block_sort_key(epoch_col: str, seed: int) -> Column:
    """Return a pseudorandom key between 0 and 1 that orders a source's blocks within an epoch."""
    return deterministic_uniform(F.lit(seed), "source", epoch_col, "block")


def _assign_blocks(df: DataFrame, sampling_plan: DataFrame, seed: int) -> DataFrame:
    """Join the sampling plan, and add each row's block and its last-epoch sort key (`turn`)."""
    return (
        df.join(sampling_plan, "source")
        .withColumn("block", F.pmod("draw", "blocks"))
        .withColumn("turn", _block_sort_key("whole_passes", seed))
    )


def _find_last_epoch_cutoff(doc_sizes: DataFrame) -> DataFrame:
    """Return (source, last_turn, last_draw): the last block and row that each budget includes."""
    token_sum = F.sum("n_tokens").alias("n_tokens")
    block_sizes = doc_sizes.groupBy("source", "rest", "turn").agg(token_sum)
    bucketed_blocks = block_sizes.withColumn(
        "block", F.floor(F.col("turn") * NUM_RANGE_BUCKETS)
    )
    last_blocks = (
        with_preceding_sum(
            bucketed_blocks, "before", "n_tokens", ["turn"], within=["source"]
        )
        .filter("before < rest AND rest <= before + n_tokens")
        .selectExpr("source", "turn", "rest - before AS room")
    )
    running_total = F.sum("n_tokens").over(
        Window.partitionBy("source", "turn").orderBy("draw")
    )
    return (
        doc_sizes.join(broadcast_if_small(last_blocks), ["source", "turn"])
        .groupBy("source", "turn", "room", "draw")
        .agg(token_sum)
        .withColumn("fits", running_total - F.col("n_tokens") / 2 <= F.col("room"))
        .groupBy("source", F.col("turn").alias("last_turn"))
        .agg(F.max(F.when(F.col("fits"), F.col("draw"))).alias("last_draw"))
    )
