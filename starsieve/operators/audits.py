"""Unification audits: failed casts, unknown verdicts, duplicates, sparsity and label leakage."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit

from starsieve.functions.column_kinds import names_a_verdict
from starsieve.functions.numbers import finite_or_null, is_finite, to_number
from starsieve.functions.text import quoted, normalize_verdict
from starsieve.operators.correlation import IS_HIGHLY_CORRELATED, correlate
from starsieve.operators.lineage import catalog_columns, source_column_names
from starsieve.operators.reshape import melt
from starsieve.operators.unify import Catalogs, lookup_label, select_source_columns
from starsieve.schema import FEATURES, NUMERIC_TARGETS, OBJECT_KEY
from starsieve.sources.settings import ColumnMap, LabelTerms
from starsieve.workspace import create_local_df, get_shuffle_partitions

SPARSITY_THRESHOLD = 0.95

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def _melt_catalogs(
    catalogs: Catalogs, columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Unpivot the given columns of each catalog and union the results, tagged by ``mission``."""
    melted_dfs = [
        melt(catalogs[mission], [], names).withColumn("mission", lit(mission))
        for mission, names in columns.items()
    ]
    return reduce(DataFrame.unionByName, melted_dfs).withColumn(
        "value", expr("string(value)")
    )


def audit_numeric_coercion(catalogs: Catalogs, column_map: ColumnMap) -> DataFrame:
    """Summarize the results of casting source values to numbers, per mission and numeric target."""
    sources_by_mission = {
        mission: {
            target: source
            for target in NUMERIC_TARGETS
            if (source := column_map.chosen(mission, target, catalog.columns))
        }
        for mission, catalog in catalogs.items()
    }
    melted_df = _melt_catalogs(
        catalogs,
        {
            mission: [*sources.values()]
            for mission, sources in sources_by_mission.items()
        },
    )
    by_rejected_value_df = (
        melted_df.selectExpr("*", f"{to_number('value')} AS number")
        .selectExpr(
            "*",
            f"{finite_or_null('number')} AS finite",
            "IF(number IS NULL, value, NULL) AS rejected",
        )
        .groupBy("mission", "column_no", "rejected")
        .agg(
            expr("count_if(value IS NULL) AS nulls"),
            expr("count(finite) AS finites"),
            expr("count(number) AS numbers"),
            expr("count(rejected) AS rejects"),
            expr("min(finite) AS low"),
            expr("max(finite) AS high"),
        )
    )
    counts_df = by_rejected_value_df.groupBy("mission", "column_no").agg(
        expr("sum(nulls) AS null_cells"),
        expr("sum(finites) AS finite_cells"),
        expr("sum(numbers - finites) AS infinite_cells"),
        expr("sum(rejects) AS rejected_cells"),
        expr("min(low) AS min_value"),
        expr("max(high) AS max_value"),
        expr("min_by(rejected, struct(-rejects, rejected)) AS top_rejected"),
    )
    targets_df = create_local_df(
        melted_df.sparkSession,
        [
            (mission, column_no, target, source)
            for mission, sources in sources_by_mission.items()
            for column_no, (target, source) in enumerate(sources.items())
        ],
        "mission string, column_no int, target string, source_column string",
    )
    return (
        targets_df.join(counts_df, ["mission", "column_no"], "left")
        .drop("column_no")
        .fillna(0, ["null_cells", "finite_cells", "infinite_cells", "rejected_cells"])
    )


def audit_verdict_terms(
    catalogs: Catalogs, column_map: ColumnMap, terms: LabelTerms
) -> DataFrame:
    """Report the label, row count, spelling count and row share per mission and verdict term."""
    spellings_df = (
        select_source_columns(catalogs, column_map).groupBy("mission", "label").count()
    )
    totals_df = spellings_df.groupBy("mission").agg(
        F.sum("count").alias("catalog_rows")
    )
    return (
        spellings_df.groupBy("mission", normalize_verdict("label").alias("term"))
        .agg(F.sum("count").alias("n_rows"), count("label").alias("spellings"))
        .join(broadcast(totals_df), "mission")
        .withColumn("label", lookup_label(terms, col("mission"), col("term")))
        .selectExpr(
            "mission",
            "term",
            "label",
            "n_rows",
            "spellings",
            "n_rows / catalog_rows AS share",
        )
    )


def project_labelled_rows(mapped_df: DataFrame) -> DataFrame:
    """Project labelled rows to key, ``row_no``, label and a bitmask of their non-null features."""
    bitmask_expr = " + ".join(
        f"IF({name} IS NULL, 0, {1 << bit})" for bit, name in enumerate(FEATURES)
    )
    return mapped_df.filter("label IS NOT NULL").selectExpr(
        *OBJECT_KEY, "row_no", "label", f"{bitmask_expr} AS filled"
    )


def audit_duplicate_objects(labelled_df: DataFrame) -> DataFrame:
    """Count conflicting labels and lost features per duplicated object when keeping its first row."""
    objects_df = labelled_df.groupBy(*OBJECT_KEY).agg(
        expr("count(*) AS labelled_rows"),
        expr("min(row_no) AS kept_row_no"),
        expr("min_by(label, row_no) AS kept_label"),
        expr("sum(label) AS positives"),
        expr("bit_count(bit_or(filled) - min_by(filled, row_no)) AS lost_features"),
    )
    return objects_df.filter("labelled_rows > 1").selectExpr(
        *OBJECT_KEY,
        "labelled_rows",
        "kept_row_no",
        "kept_label",
        "IF(kept_label = 1, labelled_rows - positives, positives) AS overruled_rows",
        "lost_features",
    )


def find_dropped_duplicates(labelled_df: DataFrame) -> DataFrame:
    """Map each ``row_no`` dropped by deduplication to the ``kept_row_no`` of the same object.

    The join key is salted to avoid skew, spreading an object with many rows across partitions.
    """
    n_salts = get_shuffle_partitions(labelled_df.sparkSession)
    salted_df = labelled_df.selectExpr(
        *OBJECT_KEY, "row_no", f"pmod(hash(row_no), {n_salts}) AS salt"
    )
    retained_df = (
        salted_df.groupBy(*OBJECT_KEY, "salt")
        .agg(F.min("row_no").alias("first"), F.max("row_no").alias("last"))
        .withColumn("kept_row_no", F.min("first").over(Window.partitionBy(*OBJECT_KEY)))
        .filter("last > kept_row_no")
    )
    return (
        salted_df.join(retained_df, [*OBJECT_KEY, "salt"])
        .filter("row_no > kept_row_no")
        .select(*OBJECT_KEY, "row_no", "kept_row_no")
    )


def row_funnel(mapped_df: DataFrame, missions: Sequence[str]) -> DataFrame:
    """Count unlabelled, duplicate and retained rows, and objects with no label, per mission."""
    objects_df = mapped_df.groupBy(*OBJECT_KEY).agg(
        expr("count(*) AS n_rows"),
        expr("count(label) AS labelled"),
        expr("min_by(label, row_no) FILTER (WHERE label IS NOT NULL) AS kept_label"),
    )
    counts_df = objects_df.groupBy("mission").agg(
        expr("sum(n_rows) AS rows_read"),
        expr("sum(n_rows - labelled) AS unlabelled"),
        expr("sum(labelled) - count(kept_label) AS repeated"),
        expr("count_if(kept_label = 1) AS kept_positive"),
        expr("count_if(kept_label = 0) AS kept_negative"),
        expr("count_if(labelled = 0) AS objects_lost"),
    )
    missions_df = create_local_df(
        mapped_df.sparkSession, [(name,) for name in missions], "mission string"
    )
    return missions_df.join(counts_df, "mission", "left").fillna(0)


def column_sparsity(catalogs: Catalogs) -> DataFrame:
    """Report each catalog column's blank rate and whether it has a single distinct value.

    Values are compared by their 64-bit hashes to avoid a sort-based aggregation.
    """
    columns = {
        mission: source_column_names(catalog) for mission, catalog in catalogs.items()
    }
    # For most values, comparing the first character short-circuits the regex.
    is_non_blank = r"value >= '!' OR value IS NOT NULL AND value RLIKE r'\S'"
    counts_df = (
        _melt_catalogs(catalogs, columns)
        .selectExpr(
            "mission", "column_no", f"IF({is_non_blank}, xxhash64(value), NULL) AS text"
        )
        .groupBy("mission", "column_no")
        .agg(
            expr("count(*) AS cells"),
            expr("count_if(text IS NULL) AS blank"),
            expr("min(text) = max(text) AS single"),
        )
    )
    return (
        catalog_columns(catalogs)
        .join(counts_df, ["mission", "column_no"], "left")
        .selectExpr(
            "mission",
            "column_name",
            "coalesce(blank, 0) AS blank_cells",
            "blank / cells AS blank_share",
            f"coalesce(blank / cells > {SPARSITY_THRESHOLD}D, false) AS too_sparse",
            "coalesce(single, false) AS single_valued",
        )
    )


def audit_label_leakage(
    catalogs: Catalogs, column_map: ColumnMap, terms: LabelTerms
) -> DataFrame:
    """Flag catalog columns whose name or correlation with the label suggests label leakage."""
    names = {
        mission: source_column_names(catalog) for mission, catalog in catalogs.items()
    }

    def select_label_and_values(mission: str, groups: Collection[tuple]) -> DataFrame:
        label_column = column_map.chosen(mission, "label", names[mission])
        verdict = expr(f"string({quoted(label_column) if label_column else 'NULL'})")
        values_sql = ", ".join(
            f"string({quoted(name) if (mission, column_no) in groups else 'NULL'})"
            for column_no, name in enumerate(names[mission])
        )
        return catalogs[mission].select(
            lit(mission).alias("mission"),
            lookup_label(terms, lit(mission), normalize_verdict(verdict)).alias("y"),
            expr(f"array({values_sql}) AS cells"),
        )

    def build_pairs(groups: Collection[tuple]) -> DataFrame:
        missions = sorted({mission for mission, _ in groups})
        return (
            reduce(
                DataFrame.unionByName,
                (select_label_and_values(mission, groups) for mission in missions),
            )
            .filter("y IS NOT NULL")
            .selectExpr("mission", "y", "posexplode(cells) AS (column_no, text)")
            .selectExpr("*", f"{to_number('text')} AS x")
            .filter(is_finite("x"))
        )

    column_keys = {
        (mission, column_no)
        for mission in names
        for column_no in range(len(names[mission]))
    }
    correlations_df = correlate(build_pairs, ["mission", "column_no"], column_keys)
    return (
        catalog_columns(catalogs)
        .join(correlations_df, ["mission", "column_no"], "left")
        .withColumn("name_hit", names_a_verdict("column_name"))
        .selectExpr(
            "mission",
            "column_name",
            "name_hit",
            "coalesce(n_pairs, 0) AS n_pairs",
            "correlation",
            f"name_hit OR {IS_HIGHLY_CORRELATED} AS suspect",
        )
    )


def count_distinct_ids(catalogs: Catalogs, column_map: ColumnMap) -> DataFrame:
    """Return the non-null count and approximate distinct count of each candidate ID column."""
    candidates = {
        mission: column_map.present(mission, "object_id", catalog.columns)
        for mission, catalog in catalogs.items()
    }
    melted_df = _melt_catalogs(catalogs, candidates).filter("value IS NOT NULL")
    # Hash the values first, because the HLL sketch ignores empty strings.
    counts_df = melted_df.groupBy("mission", "column_no").agg(
        expr("count(*) AS n_filled"),
        expr(
            f"least(count(*), hll_sketch_estimate(hll_sketch_agg(xxhash64(value), {_SKETCH_BITS})))"
        ).alias("n_distinct"),
    )
    columns_df = create_local_df(
        melted_df.sparkSession,
        [
            (mission, *column)
            for mission, names in candidates.items()
            for column in enumerate(names)
        ],
        "mission string, column_no int, source_column string",
    )
    return (
        columns_df.join(counts_df, ["mission", "column_no"], "left")
        .drop("column_no")
        .fillna(0)
    )
