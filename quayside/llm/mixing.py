"""Mix sources to target weights using systematic sampling.

Within a source, a running sum assigns each document an interval whose length is its expected number
of copies. The intervals are shifted by a single random offset, and a document is sampled once per
integer in its interval, so its copy count is the expected value rounded down or up. Documents are
sorted by size, which keeps each source's total within one document of its target.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.frames import (
    WORD_PATTERN,
    pack_passthrough_columns,
    store,
    store_with_row_ids,
    unpack_passthrough_columns,
    text_or_empty,
)
from quayside.operators.keyed import join_lookup
from quayside.operators.running_sums import running_sum

# Use decimals so that sums do not depend on the order in which tasks add values.
_COPIES_TYPE = "decimal(16,12)"
_OFFSET_STEPS = 10**12


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return a ``weight`` per ``source``, cycling ``pattern`` over sorted sources (nulls last)."""
    sources = documents.select("source").distinct()
    ranked = running_sum(sources, [], [F.asc_nulls_last("source")], F.lit(1), "rank")
    index = ((F.col("rank") - 1) % len(pattern)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(map(float, pattern))), index).alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    budget: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Add per-row ``size`` and ``copies``, and per-source ``source_size`` and ``target``.

    ``budget`` times the total size is allocated across sources in proportion to ``weights``, which
    has one ``weight`` per ``source``. Each target is capped at ``max_epochs`` times its source's
    size, and the excess is redistributed to the other sources. Null is treated as its own source.
    Sources with no weight or size are not sampled, and a null size counts as 0. Rows of equal size
    are ordered by a hash of ``seed`` and ``doc_id``, so reruns are deterministic; remaining ties
    keep their input order.
    """
    plan = _build_mix_plan(documents, weights, size, budget, max_epochs, seed)
    return unpack_passthrough_columns(plan, "size", "source_size", "target", "copies")


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    budget: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each input row unchanged, repeated ``copies`` times as computed by ``plan_mix``."""
    plan = _build_mix_plan(documents, weights, size, budget, max_epochs, seed)
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return plan.select("carried", exploded_copies).select("carried.*")


def _build_mix_plan(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    budget: float,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    rows = store_with_row_ids(
        documents.select(
            pack_passthrough_columns(documents.columns),
            "source",
            F.coalesce(size, F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), "doc_id").alias("lot"),
        )
    )
    source_sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = store(
        join_lookup(source_sizes, weights.select("source", "weight"), ["source"])
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0))
    targets = sources.withColumn(
        "target", _source_target_size(sources, budget, max_epochs)
    )
    with_rates = join_lookup(
        rows.drop("carried"),
        targets.withColumn("expected", rate.cast(_COPIES_TYPE)),
        ["source"],
    )

    intervals = running_sum(
        with_rates, ["source"], ["size", "lot", "row"], F.col("expected"), "end"
    )
    offset = (
        F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    )
    end = F.col("end") + offset.cast(_COPIES_TYPE)
    copies = (F.floor(end) - F.floor(end - F.col("expected"))).cast("long")
    # Every row has a match. The left join stops Spark from broadcasting highly compressible texts.
    return rows.select("row", "carried").join(
        intervals.withColumn("copies", copies), "row", "left"
    )


def _source_target_size(sources: DataFrame, budget: float, max_epochs: float) -> Column:
    """Compute each source's target size by water-filling.

    The allocation per unit of weight increases until the uncapped sources exhaust the budget.
    """
    weight = F.coalesce("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    unit_share, n_capped = 0.0, None
    while True:
        is_capped = cap <= unit_share * weight
        stats = sources.agg(
            F.count_if(is_capped).alias("n_capped"),
            F.sum(
                budget * F.col("source_size") - F.when(is_capped, cap).otherwise(0)
            ).alias("left"),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if stats.n_capped == n_capped or not stats.open_weight:
            return F.least(cap, unit_share * weight)
        unit_share = max(unit_share, stats.left / stats.open_weight)
        n_capped = stats.n_capped
