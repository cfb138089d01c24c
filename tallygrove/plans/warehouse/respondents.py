"""Build a star schema and a wide feature table from four surveys with different encodings.

A respondent's fact row and three dimension rows all come from one raw row and share one key. The
surveys are therefore harmonised once into a respondent table, and the fact table, dimensions and
mart are projections of it, so the mart needs no join. Generating keys requires one shuffle, which
jobs that only aggregate the mart skip.

Ratings keep each survey's own scale. The personality studies measure dishonesty towards the
partner, which is used as a proxy for the label in the other surveys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallygrove.functions.coding import age_band, recode_numeric
from tallygrove.functions.names import ColumnOrName
from tallygrove.functions.numeric import months_to_years
from tallygrove.functions.text import prefixed_key
from tallygrove.operators.joins import star_join
from tallygrove.operators.ordering import number_rows
from tallygrove.operators.shaping import (
    conform_columns,
    union_sources,
    passthrough_columns,
)
from tallygrove.plans.warehouse.staging import (
    decode_couples,
    decode_marriage,
    decode_social,
    decode_trait,
)
from tallygrove.session import cache_per_context
from tallygrove.sources.schemas import (
    BOOLEAN,
    DOUBLE,
    LONG,
    STRING,
    TRAITS,
    build_schema,
)
from tallygrove.sources.tables import read_input

DECODERS = {
    "marriage": decode_marriage,
    "social": decode_social,
    "couples": decode_couples,
    "trait": decode_trait,
}
# Maps marital happiness codes (very happy to not too happy) to the 1 to 5 satisfaction scale.
HAPPINESS_TO_RATING = {1: 5, 2: 3, 3: 1}

KEY = "infidelity_key"
LABEL = "had_affair"
# Model input features, in order.
FEATURES = (
    "age",
    "education_years",
    "religiousness",
    "occupation",
    *TRAITS,
    "years_in_relationship",
    "has_children",
    "satisfaction_rating",
    "love_rating",
    "desire_rating",
)

PERSON_COLUMNS = {
    "gender": STRING,
    "age": DOUBLE,
    "age_group": STRING,
    "education_level": STRING,
    "education_years": DOUBLE,
    "religiousness": DOUBLE,
    "occupation": DOUBLE,
}
PERSONALITY_COLUMNS = dict.fromkeys(TRAITS, DOUBLE)
RELATIONSHIP_COLUMNS = {
    "years_in_relationship": DOUBLE,
    "has_children": BOOLEAN,
    "num_children": DOUBLE,
    "satisfaction_rating": DOUBLE,
    "love_rating": DOUBLE,
    "desire_rating": DOUBLE,
    "attachment_style": STRING,
}
OUTCOME_COLUMNS = {
    LABEL: BOOLEAN,
    "affair_intensity": DOUBLE,
    "dishonesty_score": DOUBLE,
}
MART_COLUMNS = {
    "data_source": STRING,
    **OUTCOME_COLUMNS,
    **PERSON_COLUMNS,
    **PERSONALITY_COLUMNS,
    **RELATIONSHIP_COLUMNS,
}
RESPONDENT_SCHEMA = build_schema(
    line_no=LONG, has_partner=BOOLEAN, infidelity_type=STRING, **MART_COLUMNS
)


@cache_per_context
def _source_column_mappings() -> dict[str, dict[str, ColumnOrName]]:
    """Return each staged survey's column mapping to the respondent table. Unmapped columns are null."""
    common_columns = {
        **passthrough_columns("line_no", "age", "data_source"),
        "age_group": age_band("age"),
        "has_partner": lit(True),
    }
    relationship_years = months_to_years("relationship_length_months")
    return {
        "marriage": {
            **common_columns,
            **passthrough_columns(
                LABEL,
                "education_level",
                "education_years",
                "religiousness",
                "occupation",
            ),
            **passthrough_columns("has_children", "num_children"),
            "years_in_relationship": "years_married",
            "satisfaction_rating": "marriage_satisfaction",
            "affair_intensity": "affair_time_spent",
        },
        "social": {
            **common_columns,
            **passthrough_columns(
                LABEL, "gender", "education_level", "education_years"
            ),
            "religiousness": "religious_attendance",
            "satisfaction_rating": recode_numeric(
                "marital_happiness_score", HAPPINESS_TO_RATING
            ),
        },
        "couples": {
            **common_columns,
            **passthrough_columns(
                LABEL, "gender", "attachment_style", "infidelity_type"
            ),
            "years_in_relationship": relationship_years,
            "satisfaction_rating": "relationship_satisfaction",
            "love_rating": "love",
            "desire_rating": "desire",
        },
        "trait": {
            **common_columns,
            **passthrough_columns("gender", *TRAITS),
            LABEL: "had_dishonesty",
            "has_partner": "in_relationship",
            "years_in_relationship": relationship_years,
            "dishonesty_score": "relationship_dishonesty",
        },
    }


def read_surveys(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four raw surveys, keyed by source name."""
    return {
        source: read_input(spark, data_dir, f"{source}_survey") for source in DECODERS
    }


def harmonise(surveys: Mapping[str, DataFrame]) -> DataFrame:
    """Decode and union raw surveys, given by source name, into a respondent table without keys."""
    return _union_surveys(
        {source: DECODERS[source](raw_df) for source, raw_df in surveys.items()}
    )


def build_respondents_from_staging(
    staged_surveys: Mapping[str, DataFrame],
) -> DataFrame:
    """Build keyed respondents from staged surveys, given by source name, that already have a `record_id`."""
    combined_df = _union_surveys(
        {
            source: df.withColumnRenamed("record_id", "line_no")
            for source, df in staged_surveys.items()
        }
    )
    return combined_df.withColumnRenamed("line_no", "record_id").withColumn(
        KEY, prefixed_key("data_source", "record_id")
    )


def _union_surveys(decoded_surveys: Mapping[str, DataFrame]) -> DataFrame:
    return union_sources(
        [
            conform_columns(df, _source_column_mappings()[source])
            for source, df in decoded_surveys.items()
        ],
        RESPONDENT_SCHEMA,
    )


def with_keys(respondents: DataFrame, record_id_offset: Column | int = 0) -> DataFrame:
    """Add `record_id`, numbered per source in `line_no` order after the offset, and its surrogate key."""
    numbered_df = number_rows(
        respondents, "line_no", "record_id", by=["data_source"], offset=record_id_offset
    )
    return numbered_df.withColumn(KEY, prefixed_key("data_source", "record_id"))


def build_keyed_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_keys(harmonise(read_surveys(spark, data_dir)))


def filter_partnered(respondents: DataFrame) -> DataFrame:
    """Keep respondents who are in a relationship. Only these get a fact row."""
    return respondents.filter("has_partner")


def build_unkeyed_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart rows directly from the source scans, without generating keys."""
    return filter_partnered(harmonise(read_surveys(spark, data_dir)))


def person_dimension(respondents: DataFrame) -> DataFrame:
    return respondents.selectExpr(
        f"{KEY} AS person_key", *PERSON_COLUMNS, "data_source"
    )


def personality_dimension(respondents: DataFrame) -> DataFrame:
    return respondents.selectExpr(
        f"{KEY} AS personality_key", *PERSONALITY_COLUMNS, "data_source"
    )


def relationship_dimension(respondents: DataFrame) -> DataFrame:
    return filter_partnered(respondents).selectExpr(
        f"{KEY} AS relationship_key", *RELATIONSHIP_COLUMNS, "data_source"
    )


def outcome_fact(respondents: DataFrame) -> DataFrame:
    foreign_keys = [
        f"{KEY} AS {name}_key" for name in ("person", "personality", "relationship")
    ]
    return filter_partnered(respondents).selectExpr(
        KEY, *foreign_keys, *OUTCOME_COLUMNS, "infidelity_type", "data_source"
    )


def feature_mart(respondents: DataFrame) -> DataFrame:
    return filter_partnered(respondents).selectExpr(KEY, *MART_COLUMNS)


def build_mart_from_star(
    fact_df: DataFrame,
    person_df: DataFrame,
    personality_df: DataFrame,
    relationship_df: DataFrame,
) -> DataFrame:
    """Rebuild the mart by joining the star schema, to pick up dimension rows corrected after the build."""
    dimensions = {
        "person_key": person_df,
        "personality_key": personality_df,
        "relationship_key": relationship_df,
    }
    return star_join(fact_df, dimensions).selectExpr(KEY, *MART_COLUMNS)


def dim_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each respondent's demographics and age band. Religious attendance is a proxy for religiousness."""
    return person_dimension(build_keyed_respondents(spark, data_dir))


def dim_personality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each respondent's six trait scores, which are null for surveys that do not measure them."""
    return personality_dimension(build_keyed_respondents(spark, data_dir))


def dim_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return relationship length, children and ratings for each partnered respondent."""
    return relationship_dimension(build_keyed_respondents(spark, data_dir))


def fct_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one outcome row per partnered respondent, with foreign keys to the three dimensions."""
    return outcome_fact(build_keyed_respondents(spark, data_dir))


def mart_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide feature table: each fact row with the attributes of its three dimensions."""
    return feature_mart(build_keyed_respondents(spark, data_dir))
