"""Audit a manually edited star schema and rebuild the mart from it.

The input is two tables: `star_fact`, and `star_dimensions` with one struct per dimension and key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    inline,
    isnan,
    isnotnull,
    lit,
    struct,
    when,
)

from tallygrove.functions.coding import age_band, education_band
from tallygrove.operators.shaping import union_sources, nan_to_null
from tallygrove.plans.warehouse.respondents import build_mart_from_star
from tallygrove.sources.schemas import TRAITS
from tallygrove.sources.tables import read_input

DIMENSIONS = ("person", "personality", "relationship")
TRAIT_SCALE = (1, 5)


def mart_from_edited_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart from an edited star schema, keeping all fact rows with nulls for unmatched dimensions.

    Edits are preserved as is. Placeholder or null join keys may be heavily skewed; adaptive query
    execution can split those partitions because both sides of each join are shuffled for that join alone.
    """
    star_dimensions = read_input(spark, data_dir, "star_dimensions")
    dimensions = [
        nan_to_null(
            star_dimensions.filter(isnotnull(name)).selectExpr(
                f"dimension_key AS {name}_key", f"{name}.*"
            )
        )
        for name in DIMENSIONS
    ]
    return build_mart_from_star(
        nan_to_null(read_input(spark, data_dir, "star_fact")), *dimensions
    )


def star_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and dangling foreign keys, unreferenced rows and the maximum facts per row for each dimension.

    Keys are aggregated rather than joined, so a skewed placeholder key is collapsed before the shuffle.
    """
    fact_args = ", ".join(f"'{name}', {name}_key, 1, false" for name in DIMENSIONS)
    dimension_args = ", ".join(
        f"'{name}', dimension_key, 0, {name} IS NOT NULL" for name in DIMENSIONS
    )
    stacked_keys = union_sources(
        read_input(spark, data_dir, table).selectExpr(
            f"stack(3, {stack_args}) AS (dimension, key, facts, held)"
        )
        for table, stack_args in (
            ("star_fact", fact_args),
            ("star_dimensions", dimension_args),
        )
    )
    key_stats = stacked_keys.groupBy("dimension", "key").agg(
        expr("sum(facts) AS facts"), expr("bool_or(held) AS held")
    )
    return key_stats.groupBy("dimension").agg(
        expr("sum(facts) AS fact_rows"),
        expr("sum(if(key IS NULL, facts, 0)) AS null_keys"),
        expr("sum(if(key IS NULL OR held, 0, facts)) AS dangling_keys"),
        expr("count_if(held) AS dimension_rows"),
        expr("count_if(held AND facts = 0) AS unused_rows"),
        expr("max(if(held, facts, 0)) AS most_facts_per_row"),
    )


def star_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find derived fields that are inconsistent with their source values, and trait scores that are out of range."""
    star_dimensions = read_input(spark, data_dir, "star_dimensions")
    derived_fields = {
        "person.age_group": ("person.age", age_band),
        "person.education_level": ("person.education_years", education_band),
        "relationship.has_children": (
            "relationship.num_children",
            lambda num_children: num_children > 0,
        ),
    }
    rules = [
        (
            field,
            source_col,
            derive(col(source_col)).cast("string"),
            col(field) != derive(col(source_col)),
        )
        for field, (source_col, derive) in derived_fields.items()
    ]
    expected_range = lit("{} to {}".format(*TRAIT_SCALE))
    rules += [
        (name, name, expected_range, ~col(name).between(*TRAIT_SCALE))
        for name in map("personality.{}".format, TRAITS)
    ]
    violations = [
        when(
            is_invalid & isnotnull(source_col) & ~isnan(source_col),
            struct(
                lit(field).alias("field"),
                col(source_col).alias("number"),
                expected.alias("expected"),
            ),
        )
        for field, source_col, expected, is_invalid in rules
    ]
    return star_dimensions.select(
        "dimension_key", inline(array_compact(array(*violations)))
    )
