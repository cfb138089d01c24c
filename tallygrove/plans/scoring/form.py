"""Field definitions, validation and feature encoding for the scoring form."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, xxhash64

from tallygrove.functions.coding import recode_numeric
from tallygrove.functions.names import quoted
from tallygrove.model.bundle import load_fill_values
from tallygrove.model.features import fill_missing
from tallygrove.sources.schemas import TRAITS
from tallygrove.sources.storage import new_work_folder
from tallygrove.sources.tables import input_path, read_input, write_tables

# The form's education choices in years of schooling, and the inclusive range of each numeric field.
EDUCATION_YEARS = {"high_school": 12, "college": 16, "graduate": 18}
FORM_RANGES = {
    "age": (18, 80),
    "occupation": (1, 7),
    "religiousness": (1, 5),
    **dict.fromkeys(TRAITS, (1, 5)),
    "years_in_relationship": (0, 40),
    "satisfaction_rating": (1, 5),
    "love_rating": (1, 7),
    "desire_rating": (1, 7),
}
FORM_FIELDS = (*FORM_RANGES, "education", "has_children")
# Use the client timestamp, falling back to the ingestion time.
REQUEST_TIME = "coalesce(requested_at, received_at) AS request_time"


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the request log with its stored schema, including duplicates from replays."""
    return spark.read.parquet(input_path(data_dir, "score_requests"))


def once_each(requests: DataFrame, wide: bool = False) -> DataFrame:
    """Deduplicate by `request_id`. Spark drops duplicates within each task before the shuffle.

    `dropDuplicates` shuffles an extra flag per column, which doubles the row size. Set `wide` to use
    `row_number` instead and avoid that overhead. This requires a sort and does not support streaming.
    """
    if not wide:
        return requests.dropDuplicates(["request_id"])
    row_number = F.row_number().over(
        Window.partitionBy("request_id").orderBy("request_id")
    )
    return (
        requests.withColumn("_copy_no", row_number)
        .filter("_copy_no = 1")
        .drop("_copy_no")
    )


def duplicates_are_identical(requests: DataFrame) -> bool:
    """Check whether all rows that share a `request_id` are equal. Only IDs and 64-bit row hashes are shuffled."""
    columns = list(map(quoted, requests.columns))
    row_hash = xxhash64(*columns, *map(isnull, columns))
    hashes_differ = F.min(row_hash) != F.max(row_hash)
    return (
        requests.groupBy("request_id")
        .agg(hashes_differ.alias("differ"))
        .filter("differ")
        .isEmpty()
    )


def encode_features(
    requests: DataFrame, features: Sequence[str], *passthrough: str
) -> DataFrame:
    """Select `request_id`, the `passthrough` SQL expressions and each feature as a double (null if missing).

    Features with no matching input column default to 0.
    """
    if "education" in requests.columns:
        requests = requests.withColumn(
            "education_years", recode_numeric("education", EDUCATION_YEARS)
        )
    cast_exprs = {
        name: f"nanvl(CAST({quoted(name)} AS DOUBLE), NULL)"
        for name in requests.columns
    }
    feature_exprs = [
        f"{cast_exprs.get(name, '0D')} AS {quoted(name)}" for name in features
    ]
    return requests.selectExpr("request_id", *passthrough, *feature_exprs)


def encode(
    requests: DataFrame, fill_values: Mapping[str, float], *passthrough: str
) -> DataFrame:
    """Apply `encode_features`, impute missing values and record their count in `imputed_count`."""
    null_count_expr = " + ".join(
        f"INT({quoted(feature)} IS NULL)" for feature in fill_values
    )
    encoded = encode_features(requests, list(fill_values), *passthrough).selectExpr(
        "*", f"{null_count_expr} AS imputed_count"
    )
    return fill_missing(encoded, fill_values)


def encode_requests(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Encode each request as numeric features in model order, imputing with the model's stored fill values."""
    return once_each(
        encode(
            read_requests(spark, data_dir),
            load_fill_values(spark, model_dir or data_dir),
        )
    )


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split requests into `accepted` and `rejected` tables and return one row per validation error.

    Duplicates are identical, so each request goes to exactly one table, and each table shuffles only its own rows.
    """
    requests = read_input(spark, data_dir, "score_requests")
    first_error_expr = f"coalesce({', '.join(map(_validation_error_sql, FORM_FIELDS))})"
    field_results = ", ".join(map(_validation_result_sql, FORM_FIELDS))
    errors_expr = f"filter(array({field_results}), finding -> finding.problem IS NOT NULL) AS problems"
    tables = {
        "accepted": requests.filter(f"{first_error_expr} IS NULL").distinct(),
        "rejected": requests.filter(f"{first_error_expr} IS NOT NULL")
        .distinct()
        .selectExpr("*", errors_expr),
    }
    written = write_tables(tables, output_dir or new_work_folder(spark, "validation"))
    return written["rejected"].selectExpr("request_id", "inline(problems)")


def _validation_error_sql(field: str) -> str:
    """Build SQL that evaluates to a form field's error code, or null if the field is valid."""
    cases = {f"{field} IS NULL": "missing"}
    if field in FORM_RANGES:
        low, high = FORM_RANGES[field]
        cases |= {
            f"isnan({field})": "missing",
            f"{field} < {low}": "too_low",
            f"{field} > {high}": "too_high",
        }
    if field == "education":
        cases[f"education NOT IN {tuple(EDUCATION_YEARS)}"] = "unknown_choice"
    return (
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{error}'" for condition, error in cases.items()
        )
        + " END"
    )


def _validation_result_sql(field: str) -> str:
    value_expr = f"nanvl(DOUBLE({field if field in FORM_RANGES else 'NULL'}), NULL)"
    return f"struct('{field}' AS field_name, {_validation_error_sql(field)} AS problem, {value_expr} AS bad_value)"
