"""Earliest-deadline-first scheduling over a period of any length, computed in parallel segments.

The blocks pending at the start of each segment can be derived from the weights alone, so the result
matches a sequential pass over all slots.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linernotes.llm.common.columns import long_array_literal
from linernotes.scaling.materialize import checkpoint
from linernotes.scaling.skew import MAX_PARTITIONS

_SLOTS_PER_SEGMENT = 512

# Every tier is evaluated for every slot, so work is measured in (tier, slot) pairs.
_CLAIMS_PER_TASK = 10_000_000


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide and round down. The quotient must be non-negative."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide and round up. The quotient must be non-negative."""
    return floor_div(dividend + divisor - 1, divisor)


@dataclass(frozen=True)
class SchedulePeriod:
    """A period in which tier ``t`` has ``members[t]`` queues with ``quotas[t]`` >= 1 slots each.

    Queues in a tier share release times and deadlines, so they are served round-robin. Deadline
    ties are broken by the lowest tier index.
    """

    quotas: Sequence[int]
    members: Sequence[int]

    @property
    def length(self) -> int:
        """The number of slots after which the schedule repeats."""
        return sum(quota * n for quota, n in zip(self.quotas, self.members))

    def quota(self, tier: Column) -> Column:
        """Return the number of slots per period for each queue in the tier."""
        return F.get(long_array_literal(self.quotas), tier)

    def n_members(self, tier: Column) -> Column:
        """Return the number of queues in the tier."""
        return F.get(long_array_literal(self.members), tier)

    def release(self, block: Column, tier: Column) -> Column:
        """Return the earliest slot in which a queue's block can be scheduled."""
        return floor_div(self._wide(block) * self.length, self.quota(tier))

    def deadline(self, block: Column, tier: Column) -> Column:
        """Return the slot before which a queue's block must be scheduled."""
        return ceil_div(self._wide(block + 1) * self.length, self.quota(tier))

    def slots(self, spark: SparkSession, n_slots: int) -> DataFrame:
        """Schedule the first ``n_slots``, mapping each slot ``phase`` to a ``tier`` and ``turn``."""
        segment_size = max(_SLOTS_PER_SEGMENT, len(self.quotas))
        tasks_for_workload = n_slots * len(self.quotas) // _CLAIMS_PER_TASK
        target_tasks = max(tasks_for_workload, spark.sparkContext.defaultParallelism)
        n_tasks = min(target_tasks, n_slots // segment_size + 1, MAX_PARTITIONS)
        starts = spark.range(0, n_slots, segment_size, n_tasks).toDF("start")
        latest_blocks = self._latest_blocks(starts, segment_size).repartition(
            n_tasks, "start"
        )
        tier_state = F.struct("deadline", "tier", "release", "room", "turns")
        segments = latest_blocks.groupBy("start").agg(
            F.collect_list(tier_state).alias("latest")
        )

        initial_state = F.struct(
            self._turns_taken(F.col("latest")).alias("turns"),
            F.array().cast("array<struct<tier: int, turn: bigint>>").alias("slots"),
        )
        phases = F.sequence(
            "start", F.least(F.col("start") + segment_size, F.lit(n_slots)) - 1
        )
        assignments = F.aggregate(phases, initial_state, self._fill_slot)["slots"]
        exploded_df = segments.select(
            "start", F.posexplode(assignments).alias("nth", "slot")
        )
        return checkpoint(
            exploded_df.select((F.col("start") + F.col("nth")).alias("phase"), "slot.*")
        )

    def _wide(self, count: Column) -> Column:
        """Widen a count so that multiplying it by the period length cannot overflow."""
        return count.cast("bigint" if self.length < 1 << 24 else "decimal(19)")

    def _released_before(self, slot: Column, tier: Column) -> Column:
        return ceil_div(self._wide(slot) * self.quota(tier), self.length)

    def _backlog(self, slot: Column) -> Column:
        """Count the blocks released before ``slot`` that have not been scheduled yet."""
        members = long_array_literal(self.members)
        released = F.transform(
            members, lambda n, tier: n * self._released_before(slot, tier)
        )
        return F.aggregate(released, -slot, lambda acc, n: acc + n)

    def _latest_blocks(self, starts: DataFrame, segment_size: int) -> DataFrame:
        """Find each tier's last block released before each ``start``; no other can be pending.

        ``room`` is the minimum backlog since that release. It bounds how many blocks released at
        or before that time can still be pending.
        """
        start = F.col("start")
        tier = F.col("tier")
        block = F.col("block")
        lookback_slots = F.sequence(
            F.greatest(start - segment_size + 1, F.lit(0)), start
        )
        tiers = F.explode(
            long_array_literal(range(len(self.quotas))).cast("array<int>")
        )
        n_since_release = F.least(start - F.col("release"), F.size("backlogs")).cast(
            "int"
        )
        min_backlog = F.array_min(
            F.slice("backlogs", -n_since_release, n_since_release)
        )
        running_window = Window.partitionBy("tier", "block").orderBy("start")
        return (
            starts.withColumn("backlogs", F.transform(lookback_slots, self._backlog))
            .withColumn("tier", tiers)
            .withColumn("block", self._released_before(start, tier) - 1)
            .withColumn("release", self.release(block, tier))
            .select("start", "tier", "block", "release", min_backlog.alias("room"))
            .withColumn("room", F.min("room").over(running_window))
            .withColumn("deadline", self.deadline(block, tier))
            .withColumn("turns", (block + 1) * self.n_members(tier))
        )

    def _turns_taken(self, latest_blocks: Column) -> Column:
        """Count each tier's completed turns, deferring the latest deadlines as ``room`` allows."""

        def defer_block(tiers: Column, block: Column) -> Column:
            def subtract_pending(other: Column, n: Column) -> Column:
                room = other["room"] - F.when(
                    other["release"] >= block["release"], n
                ).otherwise(0)
                turns = other["turns"] - F.when(
                    other["tier"] == block["tier"], n
                ).otherwise(0)
                return other.withField("room", room).withField("turns", turns)

            same_or_newer = F.filter(
                tiers, lambda other: other["release"] >= block["release"]
            )
            n_pending = F.least(
                F.array_min(same_or_newer["room"]), self.n_members(block["tier"])
            )
            return _evaluate_once(
                n_pending,
                lambda n: F.transform(tiers, lambda other: subtract_pending(other, n)),
            )

        tier_states = F.aggregate(
            F.sort_array(latest_blocks, asc=False), latest_blocks, defer_block
        )
        return F.array_sort(
            tier_states, lambda left, right: left["tier"] - right["tier"]
        )["turns"]

    def _fill_slot(self, state: Column, phase: Column) -> Column:
        def get_deadline_if_released(turn: Column, tier: Column) -> Column:
            block = floor_div(turn, self.n_members(tier))
            return F.when(
                self.release(block, tier) <= phase, self.deadline(block, tier)
            )

        def select_earliest(deadlines: Column) -> Column:
            tier = (F.array_position(deadlines, F.array_min(deadlines)) - 1).cast("int")
            return F.struct(
                tier.alias("tier"), F.get(state["turns"], tier).alias("turn")
            )

        def update_state(selected: Column) -> Column:
            turns = F.transform(
                state["turns"], lambda n, t: n + (t == selected["tier"]).cast("int")
            )
            slots = F.concat(state["slots"], F.array(selected))
            return F.struct(turns.alias("turns"), slots.alias("slots"))

        return _evaluate_once(
            _evaluate_once(
                F.transform(state["turns"], get_deadline_if_released), select_earliest
            ),
            update_state,
        )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value`` via a one-element array, so Spark evaluates ``value`` once."""
    return F.transform(F.array(value), func)[0]
