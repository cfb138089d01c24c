"""Population reference data: published divorce statistics and personality norms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, avg, col, expr, lit

from tallygrove.functions.coding import decode
from tallygrove.functions.text import decade_label
from tallygrove.operators.distributions import (
    describe_frequencies,
    frequencies,
    pad_frequency_table,
)
from tallygrove.operators.joins import lookup_join
from tallygrove.operators.ordering import number_rows
from tallygrove.operators.shaping import (
    complete_cases,
    conform_columns,
    select_cohort,
    union_sources,
    passthrough_columns,
    nan_to_null,
)
from tallygrove.plans.warehouse.staging import stg_court, stg_vital
from tallygrove.sources.schemas import DOUBLE, FACTORS, INT, LONG, STRING, build_schema
from tallygrove.sources.tables import read_input

VITAL_KEY_OFFSET = 1000
CONTEXT_COLUMNS = {
    "gender": STRING,
    "age_group": STRING,
    "infidelity_filing_rate": DOUBLE,
    "divorce_rate": DOUBLE,
    "stat_year": INT,
    "stat_type": STRING,
    "stat_source": STRING,
}
DECADE_LABEL_PATTERN = r"^-?[0-9]{1,19}(--?[0-9]{1,19}|\+)\z"
# Maps each trait with norms to its personality model, in `reference_key` order.
NORM_TRAITS = {**dict.fromkeys(FACTORS, "big_five"), "honesty_humility": "hexaco"}


def filter_infidelity_filings(court: DataFrame) -> DataFrame:
    """Filter court statistics to infidelity filings, excluding the all-ages totals."""
    return select_cohort(court, "motive_en = 'infidelity'", "age_group != 'all'")


def context_dimension(
    court: DataFrame, vital: DataFrame, vital_offset: int = VITAL_KEY_OFFSET
) -> DataFrame:
    """Union court and vital statistics and assign surrogate keys.

    Vital keys start after `vital_offset` or the last court key, whichever is greater.
    """
    filings = filter_infidelity_filings(court)
    common_cols = passthrough_columns("line_no", "stat_year", "stat_source")
    court_cols = {
        **passthrough_columns("gender", "age_group"),
        "infidelity_filing_rate": "filing_rate",
        "stat_type": lit("judicial"),
    }
    vital_cols = {
        "age_group": "group_en",
        "divorce_rate": "divorce_rate",
        "stat_type": "category",
    }
    combined_df = union_sources(
        [
            conform_columns(filings, common_cols | court_cols, "court"),
            conform_columns(vital, common_cols | vital_cols, "vital"),
        ],
        build_schema(data_source=STRING, line_no=LONG, **CONTEXT_COLUMNS),
    )
    offset = decode(
        "data_source", {"court": 0, "vital": max(vital_offset, filings.count())}
    )
    keyed_df = number_rows(
        combined_df, "line_no", "context_key", by=["data_source"], offset=offset
    )
    return keyed_df.select("context_key", *CONTEXT_COLUMNS)


def context_rates(court: DataFrame) -> DataFrame:
    """Compute the unweighted mean share of divorce filings that cite infidelity, per `age_decade`."""
    return _mean_by_decade(filter_infidelity_filings(court), "filing_rate")


def context_rates_from_dimension(context: DataFrame) -> DataFrame:
    """Compute `context_rates` from the context dimension."""
    return _mean_by_decade(
        nan_to_null(context).filter("stat_type = 'judicial'"), "infidelity_filing_rate"
    )


def _mean_by_decade(filings: DataFrame, rate_col: str) -> DataFrame:
    decade_filings = filings.filter(col("age_group").rlike(DECADE_LABEL_PATTERN))
    return decade_filings.groupBy(expr("age_group AS age_decade")).agg(
        avg(rate_col).alias("context_rate")
    )


def attach_context(
    df: DataFrame, rates: DataFrame | None, age_col: str, row_id_col: str
) -> DataFrame:
    """Add `age_decade` and look up its `context_rate`, which is null when no rate matches."""
    with_decade = df.withColumn("age_decade", decade_label(age_col))
    if rates is None:
        return with_decade.withColumn("context_rate", lit(None).cast("double"))
    return lookup_join(with_decade, rates, ["age_decade"], row_id_col)


def read_norm_populations(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the normative samples: complete five-factor profiles, and honesty-humility scores from the trait survey."""
    return [
        complete_cases(
            read_input(spark, data_dir, "factor_scores").select(*FACTORS), FACTORS
        ),
        read_input(spark, data_dir, "trait_survey").select("honesty_humility"),
    ]


def norm_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score frequencies for each `trait_name` in its reference population."""
    populations = read_norm_populations(spark, data_dir)
    return union_sources(
        frequencies(scores, scores.columns, "trait_name") for scores in populations
    )


def dim_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return infidelity filing rates by gender and age, and divorce rates by age and marriage duration."""
    return context_dimension(stg_court(spark, data_dir), stg_vital(spark, data_dir))


def dim_trait_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and exact quartiles of six personality traits in their populations."""
    traits = list(NORM_TRAITS)
    counts = pad_frequency_table(
        norm_frequencies(spark, data_dir), "trait_name", traits
    )
    return conform_columns(
        describe_frequencies(counts, ["trait_name"]),
        {
            "reference_key": array_position(lit(traits), col("trait_name")),
            "trait_name": "trait_name",
            "model_type": decode("trait_name", NORM_TRAITS),
            "mean_score": "mean",
            "std_score": "std",
            **passthrough_columns("p25", "p50", "p75"),
            "sample_size": "row_count",
        },
    )
