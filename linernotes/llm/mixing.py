"""Interleave sources so that every prefix of the corpus matches the target weights.

Uses proportionate-fair (Pfair) scheduling. Block ``k`` (zero-based) of a source with weight ``w``
is released at slot ``floor(k / w)`` and must be scheduled before slot ``ceil((k + 1) / w)``. Each
slot takes the released block with the earliest deadline. After any ``t`` slots, every source is
therefore less than one block away from ``w * t``.

The schedule is periodic, with a period equal to the weights' common denominator. Only one period is
computed, and blocks are joined to it to find their slots. Everything runs in the JVM.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.llm.common.columns import long_array_literal
from linernotes.llm.common.mixture import Mixture, source_key
from linernotes.llm.common.pfair import SchedulePeriod, ceil_div, floor_div
from linernotes.llm.common.prefix_sums import with_offsets
from linernotes.scaling.materialize import checkpoint
from linernotes.scaling.skew import Lookup

# The period length must fit in 64 bits.
_MAX_PERIOD = 10**18


def build_pfair_schedule(
    docs: DataFrame,
    mixture: Mixture,
    block_size: int = 4,
    resolution: int | None = None,
    seed: int = 0,
    size: str | None = None,
) -> DataFrame:
    """Compute the position of every ``(doc_id, source)`` in the interleaved corpus.

    Each queue of the mixture is shuffled by ``seed`` and split into blocks of ``block_size``
    documents. Normalized weights are accurate to 18 decimal places. If ``resolution`` is set, they
    are instead rounded down to whole slots out of that many, with at least one per nonzero weight.
    Returns ``doc_id``, ``source``, ``target_share``, ``block``, the block's ``release``,
    ``deadline`` and ``slot``, and the document's ``position``, which is the corpus sort key.

    If ``size`` names a column, such as a token count, then blocks, weights and positions are
    measured in that unit. A size that is null or below 1 counts as 1. A document belongs entirely
    to the block where it starts, so its source can run ahead by as much as it overflows that block.

    ``in_mixture`` is true up to the first slot whose queue is exhausted. Later documents are
    surplus but keep their slots. A zero-weight queue gets null slots, and an empty queue's weight
    is redistributed to the others. A null source goes to the mixture's catch-all queue. Deadline
    ties go to the queue listed first. Rows are deduplicated by ``doc_id``, taking the minimum
    source and maximum size. Rows with a null id and other columns, including the text, are ignored.
    Empty input returns no rows.
    """
    queued_df = checkpoint(_prepare_documents(docs, size).select("*", mixture.queue()))
    queue_sizes = dict(queued_df.groupBy("queue").sum("units").collect())
    n_blocks = [
        -(-queue_sizes.get(queue, 0) // block_size)
        for queue in range(len(mixture.weights))
    ]
    quotas = _compute_quotas(
        [w if n else 0 for w, n in zip(mixture.weights, n_blocks)], resolution
    )
    active_queues = [queue for queue, quota in enumerate(quotas) if quota]
    period = SchedulePeriod(
        [quotas[queue] for queue in active_queues], [1] * len(active_queues)
    )
    tier = F.col("id").cast("int")
    queues_df = docs.sparkSession.range(len(active_queues), numPartitions=1).select(
        F.get(long_array_literal(active_queues), tier).alias("queue"),
        F.get(
            long_array_literal(n_blocks[queue] for queue in active_queues), tier
        ).alias("n_blocks"),
        tier.alias("tier"),
        F.lit(0).alias("member"),
    )
    # A period can be far longer than the corpus, so only compute it until all queues are exhausted.
    slot_bounds = (
        -(-(n_blocks[queue] + 1) * period.length // quotas[queue])
        for queue in active_queues
    )
    n_slots = min(max(slot_bounds, default=0), period.length)
    return _assign_schedule_positions(
        queued_df, queues_df, period, n_slots, block_size, seed
    )


def build_tempered_schedule(
    docs: DataFrame,
    exponent: float = 0.5,
    block_size: int = 4,
    seed: int = 0,
    size: str | None = None,
) -> DataFrame:
    """Like ``build_pfair_schedule``, with one queue per source and large sources downweighted.

    A source at or below the mean size is weighted by its size. A larger one, at ``x`` times the
    mean, gets ``x**exponent`` times the mean. Weights are rounded up to whole blocks. No queue is
    exhausted until each has emitted that many blocks, so sources at or below the mean are included
    in full. Null is treated as a regular source. Deadline ties are broken by larger weight, then by
    name. Sources are never collected to the driver, so their number is unbounded.
    """
    if not 0 <= exponent <= 1:
        raise ValueError("The exponent must lie between 0 and 1.")
    queued_df = checkpoint(
        _prepare_documents(docs, size).withColumn("queue", source_key())
    )
    sizes_df = checkpoint(queued_df.groupBy("queue").agg(F.sum("units").alias("units")))
    units = F.col("units")
    mean = sizes_df.agg(F.avg("units")).first()[0] or 1
    tempered_units = F.when(units <= mean, units).otherwise(
        F.ceil(mean * (units / mean) ** exponent)
    )
    quotas_df = sizes_df.select(
        "queue",
        ceil_div(units, block_size).alias("n_blocks"),
        ceil_div(F.least(tempered_units, units), block_size).alias("quota"),
        F.lit(1).alias("one"),
    )
    # Safe to collect: quotas that sum to n blocks have fewer than sqrt(2n) distinct values.
    tiers = sorted(quotas_df.groupBy("quota").count().collect(), reverse=True)
    period = SchedulePeriod([quota for quota, _ in tiers], [n for _, n in tiers])
    tier = F.array_position(long_array_literal(period.quotas), F.col("quota")) - 1
    queues_df = with_offsets(quotas_df, "quota", ["queue"], "one").select(
        "queue",
        "n_blocks",
        tier.cast("int").alias("tier"),
        F.col("offset").alias("member"),
    )
    return _assign_schedule_positions(
        queued_df, queues_df, period, period.length, block_size, seed
    )


def apply_schedule(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the document rows that are in the mixture, sorted by schedule position."""
    positions_df = schedule.filter("in_mixture").select("doc_id", "position")
    keyed_df = docs.select("doc_id", F.struct("*").alias("doc"))
    return keyed_df.join(positions_df, "doc_id").orderBy("position").select("doc.*")


def _compute_quotas(weights: Sequence[float], resolution: int | None) -> list[int]:
    """Return each queue's slot count per period, parsing weights from their decimal strings."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights) or 1
    shares = [weight / total for weight in exact_weights]
    period_length = resolution or min(
        math.lcm(*(share.denominator for share in shares)), _MAX_PERIOD
    )
    return [
        max(int(round(period_length * share, 6)), 1) if share else 0 for share in shares
    ]


def _prepare_documents(docs: DataFrame, size: str | None) -> DataFrame:
    """Deduplicate to one row per ``doc_id``, with its ``source`` and its size in ``units``."""
    grouped_docs = docs.filter(F.col("doc_id").isNotNull()).groupBy("doc_id")
    units = F.greatest(F.max(size).cast("bigint"), F.lit(1)) if size else F.lit(1)
    return grouped_docs.agg(F.min("source").alias("source"), units.alias("units"))


def _assign_schedule_positions(
    queued_df: DataFrame,
    queues_df: DataFrame,
    period: SchedulePeriod,
    n_slots: int,
    block_size: int,
    seed: int,
) -> DataFrame:
    """Assign a block, slot and position to each document.

    ``queues_df`` has one row per queue with nonzero weight: its ``n_blocks``, its ``tier`` and its
    ``member`` index within that tier.
    """
    block = F.col("block")
    tier = F.col("tier")
    slot = F.col("slot")
    quota = period.quota(tier)
    slots_df = period.slots(queued_df.sparkSession, n_slots)

    def with_slots(df: DataFrame) -> DataFrame:
        # Zero-weight blocks match no slot. Use their block number as the join key to avoid skew.
        turn = F.coalesce(
            block % quota * period.n_members(tier) + F.col("member"), block
        )
        joined_df = df.withColumn("turn", turn).join(slots_df, ["tier", "turn"], "left")
        return joined_df.withColumn(
            "slot", floor_div(block, quota) * period.length + F.col("phase")
        )

    queue_lookup = Lookup.of(queues_df)
    first_missing_blocks_df = with_slots(
        queue_lookup.rows.withColumnRenamed("n_blocks", "block")
    )
    first_exhausted_slot = first_missing_blocks_df.agg(F.min(slot)).scalar()

    hashed_df = queued_df.withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
    offsets_df = with_offsets(hashed_df, "queue", ["draw", "doc_id"], "units")
    blocks_df = offsets_df.withColumn("block", floor_div(F.col("offset"), block_size))
    return with_slots(queue_lookup.join_onto(blocks_df, ["queue"], "left")).select(
        "doc_id",
        "source",
        F.zeroifnull(quota / max(period.length, 1)).alias("target_share"),
        "block",
        period.release(block, tier).alias("release"),
        period.deadline(block, tier).alias("deadline"),
        "slot",
        (slot * block_size + F.col("offset") % block_size).alias("position"),
        F.coalesce(slot < first_exhausted_slot, F.lit(False)).alias("in_mixture"),
    )
