"""Interleave sources in target proportions using proportionate-fair scheduling.

Each source is shuffled and split into blocks, and the mix has one block per slot. Block k of a source with
weight w is released at slot floor(k / w) and due before slot ceil((k + 1) / w). Scheduling released blocks
earliest deadline first meets every deadline, so after any number of slots each source is less than one
block from its target share (Baruah et al., "Proportionate Progress", 1996).

Weights are converted to integer ratios, so the schedule is periodic. One period is precomputed, and each
document's slot is derived from its rank using arithmetic and a join to that period.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunemart.llm.columns import make_temp_column_names, with_rank
from tunemart.session import create_literal_df

# Upper bound on both the number of sources in a mix and the sum of their integer shares.
RESOLUTION = 100_000
BLOCK_SIZE = 4


def count_documents_by_source(
    docs: DataFrame, source: str = "source"
) -> dict[Hashable, int]:
    """Return the document count for each source. Null is treated as a separate source."""
    sizes = docs.groupBy(source).count().limit(RESOLUTION + 1).collect()
    if len(sizes) > RESOLUTION:
        raise ValueError(
            f"a mix has at most {RESOLUTION} sources; group them more coarsely"
        )
    return dict(sizes)


def compute_temperature_weights(
    sizes: Mapping[Hashable, int], power: float = 0.5, min_coverage: float = 0.75
) -> dict[Hashable, float]:
    """Compute weights proportional to a power of each source's size, which downweights large sources.

    Uncapped, the smallest source would be exhausted first and end the mix. Each weight is therefore capped
    at what the source can supply to a mix containing a `min_coverage` fraction of all documents.
    """
    budget = min_coverage * sum(sizes.values())
    remaining_weight = math.fsum(size**power for size in sizes.values())
    scale = math.inf
    for size in sorted(sizes.values()):
        if budget * size**power / remaining_weight <= size:
            scale = budget / remaining_weight
            break
        budget = budget - size
        remaining_weight = remaining_weight - size**power
    quotas = {name: min(size, scale * size**power) for name, size in sizes.items()}
    total = math.fsum(quotas.values())
    return {name: quota / total for name, quota in quotas.items()}


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Hashable, float] | None = None,
    *,
    source: str = "source",
    block_size: int = BLOCK_SIZE,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Assign documents positions in a mix so that every prefix contains the sources in proportion to `weights`.

    Order by `slot` and `place` to read the mix. Each row also has its source's `target_weight`, its `block`
    index within the source, and that block's `release` and `deadline`. Weights apply to blocks of `block_size`
    documents, and default to `compute_temperature_weights` of the per-source block counts.
    The mix ends when a source that has been used `epochs` times is scheduled again. A document has one row
    for each `epoch` that uses it, or a single row with nulls if it is unused.

    Weights such as 1:2:4 or 0.6283:0.3717 are preserved exactly for any mix length. Weights that need more than
    `RESOLUTION` slots per period are rounded by `to_integer_shares`, and `target_weight` shows the result.

    Sources without a positive weight are not used, and weights without documents are ignored. A source whose
    share is below one slot per period gets one slot, which stays empty once the source is exhausted. Null is
    treated as a separate source. Text is not inspected. Duplicate rows and null ids are treated as ordinary
    documents. Empty input gives an empty result. Existing columns with the same names as the new ones are replaced.
    """
    if block_size < 1 or epochs < 1:
        raise ValueError("block_size and epochs must be at least 1")
    sizes = count_documents_by_source(docs, source)
    if weights is None:
        weights = compute_temperature_weights(
            {name: math.ceil(size / block_size) for name, size in sizes.items()}
        )
    names = sorted(
        (name for name in sizes if weights.get(name, 0) > 0),
        key=lambda name: (name is None, name),
    )
    shares = to_integer_shares([weights[name] for name in names])
    schedule = build_fair_schedule([max(share, 1) for share in shares])
    period = sum(map(len, schedule))

    def get_slot(offsets: Sequence[int], block: int) -> int:
        return block // len(offsets) * period + offsets[block % len(offsets)]

    ends = [
        get_slot(offsets, math.ceil(epochs * sizes[name] / block_size))
        for name, offsets in zip(names, schedule, strict=True)
    ]
    periods, remainder = divmod(
        min((end for end, share in zip(ends, shares) if share), default=0),
        max(period, 1),
    )

    plans = {name: {"size": size} for name, size in sizes.items()}
    start_index = 0
    for name, offsets in zip(names, schedule, strict=True):
        n_blocks = periods * len(offsets) + sum(slot < remainder for slot in offsets)
        n_sampled = min(n_blocks * block_size, epochs * sizes[name])
        plans[name] |= {
            "drawn": n_sampled,
            "turns": len(offsets),
            "first_turn": start_index,
        }
        start_index += len(offsets)

    key_col, index_col, plan_col, rank_col = make_temp_column_names(
        docs, "source", "number", "plan", "rank"
    )
    schema = (
        StructType()
        .add(key_col, docs.select(source).schema[0].dataType)
        .add(index_col, "integer")
    )
    schema.add(
        plan_col,
        StructType.fromDDL(
            "size bigint, drawn bigint, turns bigint, first_turn bigint"
        ),
    )
    plan_lookup = create_literal_df(
        docs.sparkSession,
        [(name, i, plans[name]) for i, name in enumerate(sizes)],
        schema,
    )
    docs_with_plan = docs.join(
        F.broadcast(plan_lookup), F.col(source).eqNullSafe(F.col(key_col))
    )
    ranked = with_rank(
        docs_with_plan,
        rank_col,
        index_col,
        F.xxhash64(F.lit(seed), "doc_id"),
        F.col(plan_col)["size"],
    )
    slots = [slot for offsets in schedule for slot in offsets]
    return _with_slots(ranked, plan_col, rank_col, slots, block_size).drop(
        key_col, index_col, plan_col, rank_col
    )


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Convert positive weights to the smallest integers with the same proportions.

    If those would sum to more than `RESOLUTION`, the weights are scaled to that total instead. Shares are rounded
    down, since a low-weight source given an extra slot would be exhausted early and end the mix.
    """
    total = math.fsum(weights)
    proportions, period = [weight / total for weight in weights], 1
    for proportion in proportions:
        ratio = Fraction(proportion).limit_denominator(RESOLUTION)
        period = math.lcm(period, ratio.denominator)
        if period > RESOLUTION or not math.isclose(ratio, proportion, rel_tol=1e-14):
            return [math.floor(proportion * RESOLUTION) for proportion in proportions]
    return [round(proportion * period) for proportion in proportions]


def build_fair_schedule(shares: Sequence[int]) -> list[list[int]]:
    """Return each source's slots within one period of `sum(shares)` slots. Deadline ties go to the earlier source."""
    period = sum(shares)
    releases = defaultdict(list)
    for source, share in enumerate(shares):
        for block in range(share):
            deadline = -(-(block + 1) * period // share)
            releases[block * period // share].append((deadline, source))
    schedule, ready_queue = [[] for _ in shares], []
    for slot in range(period):
        for block in releases[slot]:
            heapq.heappush(ready_queue, block)
        schedule[heapq.heappop(ready_queue)[1]].append(slot)
    return schedule


def _with_slots(
    ranked: DataFrame, plan_col: str, rank_col: str, slots: list[int], block_size: int
) -> DataFrame:
    """Assign slots to each source's documents in rank order, once per epoch. `slots` is one period, grouped by source."""
    period = len(slots)
    share_col = f"{plan_col}.turns"
    epochs_expr = f"if({rank_col} < {plan_col}.drawn, sequence(0, int(({plan_col}.drawn - 1 - {rank_col}) div {plan_col}.size)), null)"
    sample_index_expr = f"(epoch * {plan_col}.size + {rank_col})"
    with_epoch = ranked.withColumn("epoch", F.explode_outer(F.expr(epochs_expr)))
    with_block = with_epoch.withColumn(
        "block", F.expr(f"{sample_index_expr} div {block_size}")
    )
    index_col, slot_col = make_temp_column_names(with_block, "turn", "slot")
    schedule_table = pa.table(
        {
            index_col: pa.array(range(period), pa.int64()),
            slot_col: pa.array(slots, pa.int64()),
        }
    )
    # Safe to broadcast: a period has at most `RESOLUTION` slots, plus one per source.
    schedule = F.broadcast(ranked.sparkSession.createDataFrame(schedule_table))
    scheduled = with_block.join(
        schedule,
        F.expr(f"{plan_col}.first_turn + block % {share_col} = {index_col}"),
        "left",
    )
    return scheduled.withColumns(
        {
            "target_weight": F.expr(f"coalesce(try_divide({share_col}, {period}), 0D)"),
            "release": F.expr(f"block * {period} div {share_col}"),
            "deadline": F.expr(
                f"((block + 1) * {period} + {share_col} - 1) div {share_col}"
            ),
            "slot": F.expr(f"block div {share_col} * {period} + {slot_col}"),
            "place": F.expr(f"int({sample_index_expr} % {block_size})"),
        }
    ).drop(index_col, slot_col)
