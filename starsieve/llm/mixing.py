"""Weighted interleaving of sources by proportionate-fair (Pfair) scheduling, in pure Spark SQL.

Each source's documents are shuffled and split into blocks. Block j (zero-based) of a source with
weight w is released at slot floor(j / w) and due before slot ceil((j + 1) / w). Each slot is
assigned to the released block with the earliest deadline. After any t slots, the number of blocks
scheduled for each source differs from w * t by less than one.

Weights are fractions whose common denominator is the period of the schedule. The period grows with
the number of sources and the spread of their weights. Only one period is computed, as a lookup
table that gives any block's slot regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, shiftright, when

from starsieve.functions.text import quoted
from starsieve.llm.expressions import text_or_empty
from starsieve.operators.ordering import (
    BUCKET_COLUMN,
    running_totals,
    bucket_count,
    with_rank,
)
from starsieve.workspace import (
    broadcast_if_small,
    create_local_df,
    materialize,
    release,
)

BLOCK_CHARS = 16_384

# Slots per period for the lowest-weight source when weights are rounded. Keeps errors under 0.1%.
MAX_SMALLEST_QUOTA = 1200

# Each task schedules a contiguous range ("stretch") of 2 ** _STRETCH_BITS slots.
_STRETCH_BITS = 16

# Weights by source. The None key pools all unlisted sources, including null.
Weights = Mapping[str | None, float]


def _select_document_sizes(
    docs: DataFrame, source_column: str, text_column: str, *extra_exprs: str
) -> DataFrame:
    """Select each row's ``source`` and its ``size`` in characters."""
    return docs.selectExpr(
        *extra_exprs,
        f"string({quoted(source_column)}) AS source",
        f"length({text_or_empty(text_column)}) + 1L AS size",
    )


def _aggregate_source_totals(sizes_df: DataFrame, block_chars: int) -> DataFrame:
    """Return the total ``size`` and number of ``blocks`` per ``source``."""
    totals_df = sizes_df.groupBy("source").agg(F.sum("size").alias("size"))
    return totals_df.withColumn(
        "blocks", expr(f"(size + {block_chars - 1}) div {block_chars}")
    )


def compute_temperature_weights(
    docs: DataFrame,
    exponent: float = 0.5,
    max_boost: float = 1.25,
    block_chars: int = BLOCK_CHARS,
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Compute a target ``weight`` per ``source``, including null, that upweights small sources.

    A source's share of the mixed text is proportional to its size raised to ``exponent``. The share
    is capped at ``max_boost`` times the source's share of the corpus, so a mix without repeats
    retains at least about ``1 / max_boost`` of the corpus. The weight is the fraction of slots
    needed for that share: a source that fills a tenth of its only block still takes a whole slot.
    Empty input gives no weights.
    """
    totals_df = materialize(
        _aggregate_source_totals(
            _select_document_sizes(docs, source_column, text_column), block_chars
        )
    )
    corpus_size = totals_df.agg(F.sum("size")).first()[0] or 1
    raw_weight = f"pow(size, {exponent}D)"
    share_cap = f"({max_boost}D * size / {corpus_size})"
    # Sources reach their cap in this order, and the later ones split the remaining share.
    window_prefix = f"ORDER BY {share_cap} / {raw_weight}, size ROWS BETWEEN"
    over_preceding = f"OVER ({window_prefix} UNBOUNDED PRECEDING AND 1 PRECEDING)"
    over_all = f"OVER ({window_prefix} UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    remaining_share = f"1 - coalesce(sum(count * {share_cap}) {over_preceding}, 0)"
    remaining_weight = f"sum(count * {raw_weight}) {over_all} - coalesce(sum(count * {raw_weight}) {over_preceding}, 0)"
    scales_df = (
        totals_df.groupBy("size")
        .count()
        .selectExpr(f"try_divide({remaining_share}, {remaining_weight}) AS scale")
    )
    scale = scales_df.agg(F.max("scale")).first()[0] or 1
    slot_weight = expr(f"least({scale}D * {raw_weight}, {share_cap}) * blocks / size")
    total_slot_weight = totals_df.agg(F.sum(slot_weight)).first()[0] or 1
    return totals_df.select("source", (slot_weight / total_slot_weight).alias("weight"))


def compute_slot_quotas(weights: Weights) -> dict[str | None, int]:
    """Convert the positive weights to proportional integer quotas, ordered by source name.

    Quotas are exact if the lowest-weight source needs at most ``MAX_SMALLEST_QUOTA`` slots.
    Otherwise it gets that many and the other quotas are rounded.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    sources = sorted(
        filter(weights.get, weights), key=lambda name: (name is None, name)
    )
    min_weight = min(filter(None, weights.values()), default=1)
    ratios = [weights[source] / min_weight for source in sources]
    fractions = [
        Fraction(ratio).limit_denominator(MAX_SMALLEST_QUOTA**2) for ratio in ratios
    ]
    min_quota = min(
        math.lcm(*{fraction.denominator for fraction in fractions}), MAX_SMALLEST_QUOTA
    )
    return {
        source: round(ratio * min_quota)
        for source, ratio in zip(sources, ratios, strict=True)
    }


def _build_streams(totals_df: DataFrame, weights: Weights | DataFrame) -> DataFrame:
    """Materialize ``quota`` and ``blocks`` for each non-empty ``stream`` with a positive weight."""
    totals_df = totals_df.selectExpr("source AS stream", "blocks")
    if not isinstance(weights, DataFrame):
        # Safe to collect: at most one row per entry in the mapping, plus one for pooled sources.
        block_counts = dict(totals_df.collect())
        quotas = compute_slot_quotas(
            {name: weight for name, weight in weights.items() if name in block_counts}
        )
        rows = [(name, quota, block_counts[name]) for name, quota in quotas.items()]
        schema = "stream string, quota long, blocks long"
        return materialize(create_local_df(totals_df.sparkSession, rows, schema))
    weights_df = weights.groupBy(expr("string(source) AS source")).agg(
        expr("sum(double(weight)) AS weight"),
        expr("every(weight >= 0 AND weight < double('inf')) AS valid"),
    )
    joined_df = materialize(totals_df.join(weights_df, expr("source <=> stream")))
    min_weight, has_invalid = joined_df.selectExpr(
        "min(nullif(weight, 0))", "any(NOT valid)"
    ).first()
    if has_invalid:
        raise ValueError("weights must be finite and not negative")
    quota_expr = (
        f"bigint(rint(weight / {min_weight or 1}D * {MAX_SMALLEST_QUOTA})) AS quota"
    )
    streams_df = materialize(
        joined_df.filter("weight > 0").selectExpr("stream", quota_expr, "blocks")
    )
    release(joined_df)
    return streams_df


def _build_release_and_deadline(block: str, period: int) -> tuple[str, str]:
    """Build SQL for a block's ``release`` and ``deadline``, in decimals to avoid long overflow."""
    start = f"CAST({block} AS decimal(19)) * {period}"
    end = f"{start} + {period}"
    return f"{start} div quota AS release", f"({end} + quota - 1) div quota AS deadline"


def _schedule_by_deadline(turns: DataFrame, period: int) -> DataFrame:
    """Materialize the earliest-deadline-first ``phase`` of each ``stream`` and ``turn``.

    Uses Dekel and Sahni's parallel algorithm, which gives the same order as a sequential scan of
    the slots with two rankings per level of a binary tree over them. In the bottom-up pass, each
    bit of ``fits`` records whether a turn would be scheduled within the node containing its
    release, assuming no backlog from earlier nodes. In the top-down pass, the backlog is ranked
    together with those turns to fill the first half of each node.
    """
    materialized_dfs = []

    def rank_candidates(
        df: DataFrame, slot_column: str, level: int, condition: str
    ) -> DataFrame:
        """Flag the candidates for half of a node's slots (``enters``) and the top ones (``wins``)."""
        df = df.withColumns(
            {"node": shiftright(slot_column, level), "enters": expr(condition)}
        )
        order_by = ["deadline", "stream IS NULL", "stream"]
        if level <= _STRETCH_BITS:
            window_spec = (
                f"PARTITION BY stretch, node, enters ORDER BY {', '.join(order_by)}"
            )
            df = df.withColumn("rank", expr(f"row_number() OVER ({window_spec})"))
        else:
            bucketed_df = df.withColumn(
                BUCKET_COLUMN, shiftright("deadline", _STRETCH_BITS)
            )
            df = materialize(with_rank(bucketed_df, ["node", "enters"], order_by))
            release(*materialized_dfs)
            materialized_dfs.append(df)
        return df.selectExpr(
            *base_columns, "enters", f"enters AND rank <= {2**level // 2 or 1} AS wins"
        )

    def repartition_by_slot_range(df: DataFrame, slot_column: str) -> DataFrame:
        return df.withColumn(
            "stretch", shiftright(slot_column, _STRETCH_BITS)
        ).repartition("stretch")

    tree_height = (period - 1).bit_length()
    turns = repartition_by_slot_range(
        turns.selectExpr("*", "0L AS fits", "0L AS phase"), "release"
    )
    base_columns = turns.columns
    for level in range(tree_height):
        # Rank the overflow from the first half against the turns that fit in the second half.
        fits_in_child = f"getbit(fits, {level - 1})" if level else "0"
        is_candidate = (
            f"getbit(release, {level - 1}) = {fits_in_child}" if level else "true"
        )
        fits_expr = f"fits + IF(enters, int(wins), {fits_in_child}) * {2**level}L"
        turns = rank_candidates(turns, "release", level, is_candidate).withColumn(
            "fits", expr(fits_expr)
        )
    for level in range(tree_height, 0, -1):
        if level == _STRETCH_BITS < tree_height:
            turns = repartition_by_slot_range(turns, "phase")
        half_size = 2 ** (level - 1)
        is_candidate = f"release < phase OR release < phase + {half_size} AND getbit(fits, {level - 1}) = 1"
        phase_expr = f"phase + IF(wins, 0, {half_size})"
        turns = rank_candidates(turns, "phase", level, is_candidate).withColumn(
            "phase", expr(phase_expr)
        )
    phases_df = materialize(turns.select("stream", "turn", "phase"))
    release(*materialized_dfs)
    return phases_df


def _compute_period_phases(
    streams_df: DataFrame, period: int, needed: str = "quota"
) -> DataFrame:
    """Materialize the ``phase`` of each ``stream``'s first ``needed`` turns in a period."""
    step = 2**_STRETCH_BITS
    turns = (
        streams_df.withColumn(
            "start", expr(f"explode(sequence(0L, {needed} - 1, {step}))")
        )
        .repartition("stream", "start")
        .selectExpr(
            "*",
            f"explode(sequence(start, least(start + {step}, {needed}) - 1)) AS turn",
        )
        .selectExpr("stream", "turn", *_build_release_and_deadline("turn", period))
    )
    return _schedule_by_deadline(turns, period)


def build_earliest_deadline_schedule(
    spark: SparkSession, quotas: list[int]
) -> DataFrame:
    """Build one period of the schedule: the ``phase`` (slot) of each ``stream`` and ``turn``.

    Deadline ties are broken by the lowest stream index.
    """
    streams_df = create_local_df(spark, enumerate(quotas), "stream int, quota long")
    return _compute_period_phases(streams_df, max(sum(quotas), 1))


def schedule_sources(
    docs: DataFrame,
    weights: Weights | DataFrame,
    block_chars: int = BLOCK_CHARS,
    max_epochs: int = 1,
    seed: int = 0,
    carry: Sequence[str] | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Assign each row a position in the mix, with ``carry`` columns (default all) in ``document``.

    ``weights`` is a mapping, or a DataFrame of any size with ``source`` and ``weight`` columns.
    Only a mapping's None key pools sources; in a DataFrame, null is an ordinary source.

    Each row is assigned to the ``block`` of its ``stream`` (its source, or null if pooled) in which
    it starts, at character ``offset``. The block has the stream's ``target_weight``, a ``release``,
    a ``deadline`` and a ``slot`` between the two. Sorting by slot and offset gives the mix order.
    The mix ends when any stream is exhausted, and only rows before that point are ``selected``.
    Until then, streams repeat as needed for up to ``max_epochs`` epochs; repeats are additional
    rows with a higher ``epoch``.

    Rows from sources without a weight are returned unselected with a null slot, and the weights of
    sources without rows are redistributed among the others. Null text is treated as empty, and each
    text's size is its length plus one. Long texts span multiple blocks. Rows are shuffled by the
    hash of their id, including null ids, with ties broken by content hash. Duplicate rows are all
    scheduled. Empty input gives an empty result.
    """
    sizes_df = _select_document_sizes(
        docs,
        source_column,
        text_column,
        f"struct({', '.join(map(quoted, carry or docs.columns))}) AS document",
        f"shiftrightunsigned(xxhash64({quoted(id_column)}, {seed}), 1) AS draw",
        f"xxhash64({quoted(text_column)}) AS content",
    )
    if not isinstance(weights, DataFrame):
        named_sources = [source for source in weights if source is not None]
        sizes_df = sizes_df.withColumn(
            "source", when(col("source").isin(named_sources), col("source"))
        )
    streams_df = _build_streams(
        _aggregate_source_totals(sizes_df, block_chars), weights
    )
    period = streams_df.agg(F.sum("quota")).first()[0] or 1
    # The mix ends at a stream's first missing block, so its later turns need not be scheduled.
    max_blocks = f"blocks * {max_epochs}"
    phases_df = _compute_period_phases(
        streams_df, period, needed=f"least(quota, {max_blocks} + 1)"
    )
    phases_df = broadcast_if_small(phases_df.withColumnRenamed("stream", "owner"))

    def with_slot(blocks_df: DataFrame) -> DataFrame:
        joined_df = blocks_df.join(
            phases_df, expr("stream <=> owner AND block % quota = turn"), "left"
        )
        return joined_df.withColumn("slot", expr(f"block div quota * {period} + phase"))

    stream_ends_df = with_slot(streams_df.withColumn("block", expr(max_blocks)))
    cutoff_slot = stream_ends_df.agg(F.min("slot")).first()[0] or 0

    bucketed_df = sizes_df.withColumn(
        BUCKET_COLUMN, expr(f"draw div {2**63 // bucket_count(docs) + 1}")
    )
    return (
        running_totals(bucketed_df, ["source"], ["draw", "content"], ["size"])
        .join(broadcast_if_small(streams_df), expr("source <=> stream"), "left")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn(
            "block", expr(f"epoch * blocks + (size_upto - size) div {block_chars}")
        )
        .transform(with_slot)
        .selectExpr(
            "document",
            "stream",
            f"quota / {period} AS target_weight",
            "epoch",
            "block",
            *_build_release_and_deadline("block", period),
            "slot",
            f"IF(slot IS NULL, NULL, (size_upto - size) % {block_chars}) AS offset",
            f"coalesce(slot < {cutoff_slot}, false) AS selected",
        )
        .filter("selected OR epoch = 0")
    )


def select_mixed_documents(schedule: DataFrame) -> DataFrame:
    """Return the selected documents in mix order, without the scheduling columns."""
    return schedule.filter("selected").orderBy("slot", "offset").select("document.*")
