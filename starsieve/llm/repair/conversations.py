"""Diagnose conversations and repair them with minimum-cost edits.

Input rows are (conv_id, turn, role, text), ordered by turn with nulls first. Ties are broken by
role, text prefix and then text digest. A null role or text is treated as empty, and all rows with a
null conv_id form one conversation. Other columns are ignored, and empty input produces empty
output.

Full texts are shuffled once, when repairs are applied; earlier stages use digests. Rows are
processed in *segments* of consecutive turn numbers, so a very large conversation is distributed
across tasks and only one letter per row is ever aggregated in one place. A segment skewed by null
or duplicate turn numbers is first sorted across tasks and split into *sections* of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id, reverse
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsieve.functions.text import bind_variables
from starsieve.llm.expressions import prefix_scan, text_or_empty
from starsieve.llm.frames import salted_left_join
from starsieve.llm.repair.automaton import MUST_DELETE, EditCosts, SuffixAutomaton
from starsieve.operators.ordering import with_range_buckets, with_rank
from starsieve.workspace import broadcast_if_small, materialize, release, ship_package

SEGMENT_BITS = 10
SECTION_ROWS = 4096

_FAULTS = ("blank", "duplicate", "truncated")
_TURN_ORDER = "turn, role, opening, digest"
_SECTION_KEYS = "segment, section"
_SEGMENT_KEY = "xxhash64(conv_id, segment) AS key"
_BATCH_ROWS = 10_000


def _rows(turns: DataFrame) -> DataFrame:
    return turns.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        f"{text_or_empty('role')} AS role",
        f"{text_or_empty('text')} AS text",
    ).selectExpr(
        "*",
        f"shiftright(turn, {SEGMENT_BITS}) AS segment",
        "0L AS section",
        "left(text, 16) AS opening",
        "unhex(left(sha2(text, 256), 32)) AS digest",
    )


def _assign_sections(rows: DataFrame, crowded: DataFrame) -> DataFrame:
    """Split the skewed segments whose ``key`` is in ``crowded`` into numbered sections.

    Only identical rows tie in the sort order, so the assignment is deterministic. A segment whose
    key merely collides with a skewed one is ranked unnecessarily, but is not split.
    """
    if crowded.isEmpty():
        return rows
    keyed = rows.selectExpr("*", _SEGMENT_KEY)
    crowded = broadcast_if_small(materialize(crowded))
    segment_cols = ["conv_id", "segment"]
    order_cols = [*_TURN_ORDER.split(", "), "copy"]
    skewed_rows = materialize(
        keyed.join(crowded, "key", "left_semi").withColumn(
            "copy", monotonically_increasing_id()
        )
    )
    ranked = with_rank(
        with_range_buckets(skewed_rows, [*segment_cols, *order_cols]),
        segment_cols,
        order_cols,
    )
    release(skewed_rows)
    sectioned_rows = ranked.withColumn(
        "section", expr(f"(rank - 1) div {SECTION_ROWS}")
    )
    unskewed_rows = keyed.join(crowded, "key", "left_anti")
    return unskewed_rows.select(rows.columns).union(sectioned_rows.select(rows.columns))


def _with_faults(rows: DataFrame) -> DataFrame:
    """Add each row's first ``fault``.

    Only the first occurrence of a text in each section is checked for duplicates across sections.
    """
    by_content = "PARTITION BY conv_id, role, digest"
    by_turn = "ORDER BY turn, section, repeats"
    return (
        rows.selectExpr("*", r"right(rtrim(' \t\n\u000B\u000C\r', text), 1) AS ending")
        .drop("text")
        .selectExpr(
            "*",
            f"row_number() OVER ({by_content}, {_SECTION_KEYS} ORDER BY turn) > 1 AS repeats",
        )
        .selectExpr("*", f"IF(repeats, struct({_SECTION_KEYS}), NULL) AS apart")
        .selectExpr(
            "*",
            f"""CASE
                WHEN ending = '' THEN 'blank'
                WHEN repeats OR row_number() OVER ({by_content}, apart {by_turn}) > 1 THEN 'duplicate'
                WHEN ending NOT IN ('.', '!', '?') THEN 'truncated'
            END AS fault""",
        )
    )


def _diagnose_conversations(turns: DataFrame) -> DataFrame:
    """Compute each conversation's fault counts, ``signature`` and the sizes of its ``sections``."""
    role_initial_sql = "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o')"
    letter_sql = f"""CASE
        WHEN fault IS NULL THEN initial
        WHEN fault = 'truncated' THEN translate(initial, 'suao', 'SUAO')
        ELSE '{MUST_DELETE}'
    END"""
    rows = _rows(turns)
    skewed_keys = (
        rows.selectExpr(_SEGMENT_KEY)
        .groupBy("key")
        .count()
        .where(f"count > {SECTION_ROWS}")
    )
    sections = (
        _with_faults(_assign_sections(rows, skewed_keys))
        .selectExpr("*", f"{role_initial_sql} AS initial", f"{letter_sql} AS letter")
        .groupBy("conv_id", "segment", "section")
        .agg(
            expr(
                f"sort_array(collect_list(struct({_TURN_ORDER}, repeats, initial, letter))) AS own"
            ),
            *(expr(f"count_if(fault = '{fault}') AS {fault}") for fault in _FAULTS),
        )
        .selectExpr(
            *(
                "conv_id",
                "segment",
                "section",
                *_FAULTS,
                "own.turn AS turns",
                "size(own) AS size",
            ),
            "array_join(own.initial, '') AS initials",
            "array_join(own.letter, '') AS letters",
        )
    )
    turn_span = "CAST(max(array_max(turns)) AS decimal(20)) - min(array_min(turns)) + 1"
    # A turn number that spans two sections is the last of one and the first of the next, so
    # boundary turn numbers are deduplicated across sections before counting.
    boundary_turns = (
        "array_union(collect_set(array_min(turns)), collect_set(array_max(turns)))"
    )
    n_interior_turns = "greatest(size(array_compact(array_distinct(turns))) - 2, 0)"
    n_turns = f"(sum({n_interior_turns}) + size({boundary_turns}))"
    n_valid_transitions = (
        "regexp_count(array_join(parts.initials, ''), 's(?=u)|u(?=a)|a(?=u)')"
    )
    section_struct = f"struct({_SECTION_KEYS}, size, initials, letters)"
    return (
        sections.groupBy("conv_id")
        .agg(
            expr(f"try_cast(nvl({turn_span} - {n_turns}, 0) AS bigint) AS gaps"),
            *(F.sum(fault).alias(fault) for fault in _FAULTS),
            expr(f"sort_array(collect_list({section_struct})) AS parts"),
        )
        .selectExpr(
            *(
                "conv_id",
                "gaps",
                *_FAULTS,
                "array_join(parts.letters, '') AS signature",
            ),
            f"bigint(length(signature) - 1 - {n_valid_transitions}) AS illegal",
            "transform(parts, part -> struct(part.segment, part.section, part.size)) AS sections",
        )
    )


def _compute_edit_scripts(signatures: DataFrame, costs: EditCosts) -> DataFrame:
    """Solve each distinct signature, range-partitioning by suffix so tasks can reuse nodes."""

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = SuffixAutomaton(costs)
        for batch in filter(len, batches):
            cost, script = zip(
                *map(automaton.repair, batch["signature"].to_pylist()), strict=True
            )
            script = pa.array(script, batch["signature"].type)
            yield pa.record_batch(
                {"signature": batch["signature"], "cost": cost, "script": script}
            )

    ship_package(signatures.sparkSession)
    sort_key = reverse("signature")
    sorted_signatures = (
        signatures.distinct()
        .repartitionByRange(sort_key)
        .sortWithinPartitions(sort_key)
    )
    return sorted_signatures.mapInArrow(
        solve_partition, "signature string, cost bigint, script string"
    )


def plan_repairs(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Return each conversation's fault counts and the ``cost`` and ``audit`` of its best repair.

    ``gaps`` counts missing turn numbers between the first and last turn. Each row is counted under
    its first matching fault: ``blank`` if it contains only whitespace, ``duplicate`` if an earlier
    row has the same role and text, or ``truncated`` if it does not end in ``.``, ``!`` or ``?``.
    ``illegal`` counts invalid role transitions between adjacent rows; roles are identified by their
    first letter.

    The audit has one letter per edit: Keep, Rerole, Delete (required for blank and duplicate rows)
    or Insert an empty turn. Among minimum-cost repairs, the audit that sorts first is chosen.
    """
    diagnoses = materialize(_diagnose_conversations(turns))
    scripts = _compute_edit_scripts(diagnoses.select("signature"), costs)
    plans = materialize(salted_left_join(diagnoses, scripts, ["signature"], "conv_id"))
    release(diagnoses)
    audit_sql = "translate(script, 'ir', 'IR') AS audit"
    return plans.selectExpr(
        "conv_id", "gaps", *_FAULTS, "illegal", "cost", audit_sql, "script", "sections"
    )


def _explode_edits(plans: DataFrame) -> DataFrame:
    """Return one row per ``edit``, with its ``step`` in its section and that section's offset.

    The offset, ``earlier``, is the number of output turns in preceding sections.
    """
    section_scripts_sql = bind_variables(
        """transform(sections, (one, at) -> struct(
            one.segment, one.section, scripts[at] AS script, upto[at] - kept[at] AS earlier
        ))""",
        per_row=r"regexp_extract_all(script, r'[Ii]*[DKRr](?:[Ii]+\z)?', 0)",
        scripts=f"""zip_with(sections, {prefix_scan("sections.size")}, (one, stop) ->
            array_join(slice(per_row, stop - one.size + 1, one.size), ''))""",
        kept="transform(scripts, one -> length(replace(one, 'D')))",
        upto=prefix_scan("kept"),
    )
    return plans.selectExpr("conv_id", f"inline({section_scripts_sql})").selectExpr(
        "conv_id",
        "segment",
        "section",
        "earlier",
        "posexplode(split(script, '')) AS (step, edit)",
    )


def apply_repairs(turns: DataFrame, plans: DataFrame, whole: bool = False) -> DataFrame:
    """Apply the planned edits and return conv_id, turn (zero-based, contiguous), role and text.

    ``edit`` is K, R or I, and ``old_turn`` is null for inserted rows. If ``whole`` is true, each
    conversation is placed in a single partition, for consumers that must stream through it.
    """
    split_segments = plans.selectExpr("conv_id", "inline(sections)").where(
        "section = 1"
    )
    rows = _assign_sections(_rows(turns), split_segments.selectExpr(_SEGMENT_KEY))
    rows_and_edits = rows.unionByName(_explode_edits(plans), allowMissingColumns=True)
    by_section = f"PARTITION BY conv_id, {_SECTION_KEYS}"
    kind_sql = (
        "CASE WHEN edit IN ('I', 'i') THEN 'insert' WHEN edit IS NULL THEN 'row' END"
    )
    paired = (
        rows_and_edits.repartition(
            "conv_id", *([] if whole else ["segment", "section"])
        )
        .selectExpr("*", f"{kind_sql} AS kind")
        .selectExpr(
            "*",
            f"row_number() OVER ({by_section}, kind ORDER BY step, {_TURN_ORDER}) AS place",
            f"earlier + count_if(edit != 'D') OVER ({by_section} ORDER BY step) - 1 AS new_turn",
        )
        .groupBy("conv_id", "segment", "section", expr("kind <=> 'insert'"), "place")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("new_turn", "turn", "role", "text", "edit")
            )
        )
    )
    return paired.where("edit != 'D'").selectExpr(
        "conv_id",
        "new_turn AS turn",
        "IF(edit = 'K', role, IF(edit IN ('I', 'R'), 'user', 'assistant')) AS role",
        "nvl(text, '') AS text",
        "translate(edit, 'ir', 'IR') AS edit",
        "turn AS old_turn",
    )


def _hash_repaired_conversations(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Hash each repaired conversation incrementally, without loading all its rows into memory."""
    lines = (
        apply_repairs(turns, plans, whole=True)
        .sortWithinPartitions("conv_id", "turn")
        .selectExpr(
            "conv_id", r"binary(IF(turn > 0, '\n', '') || role || ':' || text) AS line"
        )
    )
    schema = StructType([lines.schema["conv_id"]]).add("digest", "binary")
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        pairs = (pair for batch in batches for pair in zip(*batch.to_pydict().values()))
        for conv_id, group in groupby(pairs, itemgetter(0)):
            digest = hashlib.sha256()
            for _, line in group:
                digest.update(line)
            yield {"conv_id": conv_id, "digest": digest.digest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while rows := list(islice(digests, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return lines.mapInArrow(hash_partition, schema)


def build_repair_report(
    turns: DataFrame, expected: DataFrame | None = None, costs: EditCosts = EditCosts()
) -> DataFrame:
    """Summarize ``plan_repairs`` and add ``repaired_sha256`` of the repaired ``role:text`` lines.

    Conversations listed in ``expected`` that have no rows are also reported, with zero counts, an
    empty audit and the digest of an empty string.
    """
    plans = plan_repairs(turns, costs)
    report_rows = plans.unionByName(
        _hash_repaired_conversations(turns, plans), allowMissingColumns=True
    )
    if expected is not None:
        report_rows = report_rows.unionByName(
            expected.select("conv_id"), allowMissingColumns=True
        )
    return report_rows.groupBy("conv_id").agg(
        *(
            expr(f"nvl(max({name}), 0) AS {name}")
            for name in ("gaps", *_FAULTS, "illegal", "cost")
        ),
        expr("nvl(max(audit), '') AS audit"),
        expr("nvl(lower(hex(max(digest))), sha2('', 256)) AS repaired_sha256"),
    )
