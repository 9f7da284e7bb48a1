"""Deduplicate and validate scoring service requests, and extract and profile their records."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import asdict

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    get,
    inline,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starsieve.functions.numbers import finite_or_null
from starsieve.functions.request_body import BODY_SCHEMA, parse_body, read_body
from starsieve.functions.text import nested_literal
from starsieve.functions.times import utc_day
from starsieve.operators.reshape import melt
from starsieve.schema import FEATURES
from starsieve.sources.settings import FeatureSpec
from starsieve.workspace import materialize, ship_package

RECORD_KEY = ("request_id", "position")
IS_ACCEPTED = "verdict = 'accepted'"
REJECTION_STATUS = (
    "CASE verdict WHEN 'accepted' THEN NULL WHEN 'unknown_model' THEN 400 ELSE 422 END"
)


def deduplicate_requests(deliveries: DataFrame) -> DataFrame:
    """Deduplicate identical request rows and record their count in ``deliveries``."""
    return deliveries.groupBy(deliveries.columns).agg(expr("count(*) AS deliveries"))


def _parse_body_exact(endpoint: Column, body: Column) -> Column:
    """Parse each non-null body with ``read_body`` in an Arrow UDF."""
    schema = StructType.fromDDL(BODY_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def parse_batch(endpoints: pa.Array, bodies: pa.Array) -> pa.Array:
        has_body = bodies.is_valid()
        requests = zip(
            endpoints.filter(has_body).to_pylist(), bodies.filter(has_body).to_pylist()
        )
        parsed = pa.array(
            [None, *(read_body(*request) for request in requests)], arrow_type
        )
        return parsed.take(
            pc.if_else(has_body, pc.cumulative_sum(has_body.cast(pa.int64())), 0)
        )

    return arrow_udf(parse_batch, schema)(endpoint, body)


def validate(requests: DataFrame, served_models: Collection[str] = ()) -> DataFrame:
    """Add ``verdict``, plus ``model_name``, ``records`` and ``n_records`` for valid requests.

    A request with an invalid value gets ``bad_names`` instead, with one list per record. Only
    bodies that Spark's native parser rejects are sent from the JVM to Python.
    """
    ship_package(requests.sparkSession)
    accepted_verdict = when(col("model_name").isin(list(served_models)), "accepted")
    unparsed_body = expr("IF(_parsed.fault = 'not_json', body, NULL)")
    parsed_body = coalesce(_parse_body_exact(col("endpoint"), unparsed_body), "_parsed")
    # Unpack with generators so that a downstream filter does not parse every body again.
    parsed_df = (
        requests.selectExpr(
            "*", f"explode(array({parse_body('endpoint', 'body')})) AS _parsed"
        )
        .select("*", inline(array(parsed_body)))
        .drop("_parsed")
    )
    return parsed_df.withColumns(
        {
            "verdict": coalesce("fault", accepted_verdict, lit("unknown_model")),
            "n_records": array_size("records"),
        }
    ).drop("fault")


def _explode_records(validated: DataFrame, generator: str, spread: bool) -> DataFrame:
    records = validated.selectExpr(
        "* EXCEPT (body, records, bad_names)", f"{generator} AS (record_no, record)"
    ).selectExpr("* EXCEPT (record_no)", "coalesce(record_no + 1, 0) AS position")
    if spread:
        records = records.repartition(*RECORD_KEY)
    return records.selectExpr(
        "*",
        *(f"record.features[{index}] AS {name}" for index, name in enumerate(FEATURES)),
    )


def record_as_map() -> Column:
    """Return a map of all field names and values submitted in a row's ``record``."""
    features = map_from_arrays(
        nested_literal(FEATURES, "array<string>"), "record.features"
    )
    return map_concat(
        map_filter(features, lambda _, value: value.isNotNull()), "record.strays"
    )


def explode_valid_records(deliveries: DataFrame, spread: bool = False) -> DataFrame:
    """Explode valid requests into one row per ``record``, with its ``position`` and features.

    Set ``spread`` before expensive work to repartition the records of large batches across tasks.
    """
    return _explode_records(
        validate(deduplicate_requests(deliveries)), "posexplode(records)", spread
    )


def explode_accepted_records(validated: DataFrame, spread: bool = False) -> DataFrame:
    """Explode accepted requests into one row per record, like ``explode_valid_records``.

    A rejected request or an empty batch produces a single row at position 0. Rejected requests
    keep their raw body in ``refused_body``.
    """
    requests = validated.selectExpr(
        "*", f"IF({IS_ACCEPTED}, NULL, body) AS refused_body"
    )
    return _explode_records(
        requests, f"posexplode_outer(IF({IS_ACCEPTED}, records, NULL))", spread
    )


def feature_coverage(records: DataFrame, specs: Sequence[FeatureSpec]) -> DataFrame:
    """Count the records with each feature or unknown field, and values outside its form range."""
    spec_array = nested_literal(
        [asdict(spec) for spec in specs],
        "array<struct<name: string, required: boolean, form_min: double, form_max: double>>",
    )
    entries = (
        records.selectExpr(
            "map_keys(record.strays) AS strays",
            "posexplode(record.features || map_values(record.strays)) AS (index, value)",
        )
        .withColumn("spec", get(spec_array, "index"))
        .selectExpr(
            f"least(index, {len(FEATURES)}) AS index",
            f"get(strays, index - {len(FEATURES)}) AS stray",
            "value",
            "value < spec.form_min AS below",
            "value > spec.form_max AS above",
        )
    )
    counts = materialize(
        entries.groupBy("index", "stray").agg(
            expr("count(*) AS n_entries"),
            expr("count(value) AS records_with"),
            expr("count_if(below) AS below_range"),
            expr("count_if(above) AS above_range"),
        )
    )
    # Every record has an entry (possibly null) for the first feature, so its count is the total.
    total_row = counts.where("index = 0").first()
    if total_row is None:
        features = records.sparkSession.range(len(specs)).selectExpr("int(id) AS index")
        counts = features.join(counts, "index", "left").fillna(0)
    return counts.withColumn("spec", get(spec_array, "index")).selectExpr(
        "coalesce(stray, spec.name) AS name",
        "stray IS NULL AS known",
        "coalesce(spec.required, false) AS required",
        "records_with",
        f"{total_row.n_entries if total_row else 0}L - records_with AS records_without",
        "below_range",
        "above_range",
    )


def feature_drift(records: DataFrame, training_summary: DataFrame) -> DataFrame:
    """Compare submitted values with the training data summary, per UTC day and feature."""
    dated_records = records.withColumn("day", utc_day("received_at"))
    melted = melt(dated_records, ["day"], FEATURES).withColumn(
        "value", expr(finite_or_null("value"))
    )
    # The summary has one row per feature, so it is safe to broadcast.
    return (
        melted.join(broadcast(training_summary), "column_no")
        .groupBy("day", "feature")
        .agg(
            expr("count(*) AS n_records"),
            expr("count(value) AS n_values"),
            expr("max(median_value) AS training_median"),
            expr("count_if(value > median_value) AS above"),
            expr("count_if(value NOT BETWEEN min_value AND max_value) AS outside"),
        )
        .selectExpr(
            "* EXCEPT (above, outside)",
            "nvl2(training_median, above, NULL) AS above_median",
            "nvl2(training_median, outside, NULL) AS outside_range",
        )
    )
