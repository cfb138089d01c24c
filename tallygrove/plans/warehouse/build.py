"""Build and publish all warehouse layers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallygrove.functions.names import quoted
from tallygrove.operators.shaping import union_sources
from tallygrove.plans.warehouse import population, respondents, staging
from tallygrove.session import run_concurrently
from tallygrove.sources.schemas import INT, LONG, RAW_TABLES, STRING, build_schema
from tallygrove.sources.storage import new_work_folder
from tallygrove.sources.tables import (
    VIEW_LAYER,
    DataDir,
    Release,
    Warehouse,
    validate_input_schema,
    create_local_table,
)

# Relation name -> (layer, builder). Builders read either the raw tables or the keyed respondents.
SURVEYS = {
    "stg_marriage": (VIEW_LAYER, staging.stg_marriage),
    "stg_social": (VIEW_LAYER, staging.stg_social),
    "stg_couples": (VIEW_LAYER, staging.stg_couples),
    "stg_trait": (VIEW_LAYER, staging.stg_trait),
}
RAW_DERIVED_RELATIONS = {
    "dim_trait_norms": ("dimensions", population.dim_trait_norms),
    "dim_context": ("dimensions", population.dim_context),
    "stg_factor_scores": (VIEW_LAYER, staging.stg_factor_scores),
    "stg_court": (VIEW_LAYER, staging.stg_court),
    "stg_vital": (VIEW_LAYER, staging.stg_vital),
}
STAR_RELATIONS = {
    "fct_outcome": ("facts", respondents.outcome_fact),
    "dim_person": ("dimensions", respondents.person_dimension),
    "dim_personality": ("dimensions", respondents.personality_dimension),
    "dim_relationship": ("dimensions", respondents.relationship_dimension),
}
RESPONDENT_DERIVED_RELATIONS = {
    **STAR_RELATIONS,
    "mart_features": ("marts", respondents.feature_mart),
}
RELATIONS = RAW_DERIVED_RELATIONS | SURVEYS | RESPONDENT_DERIVED_RELATIONS

FACT_DIMENSIONS = {
    "dim_person": "person_key",
    "dim_personality": "personality_key",
    "dim_relationship": "relationship_key",
}
PRIMARY_KEYS = {
    **FACT_DIMENSIONS,
    "dim_context": "context_key",
    "dim_trait_norms": "reference_key",
    "fct_outcome": respondents.KEY,
    "mart_features": respondents.KEY,
}
SUMMARY_SCHEMA = build_schema(
    relation_name=STRING,
    layer=STRING,
    kind=STRING,
    row_count=LONG,
    column_count=INT,
    null_cells=LONG,
)


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish seven staging views, five dimensions, the fact table and the mart, and return a summary of each.

    The tables replace the previous release atomically, and only after key validation passes. A restart
    with the same `run_id` reuses the tables that were already completed.
    """
    run_concurrently(
        spark, lambda name: validate_input_schema(spark, data_dir, name), RAW_TABLES
    )
    with Warehouse(
        spark, output_dir or new_work_folder(spark, "warehouse"), run_id
    ).release() as release:
        relations = publish_layers(release, data_dir)

    def summarise_relation(name: str) -> tuple:
        layer, _ = RELATIONS[name]
        return (
            name,
            layer,
            "view" if layer == VIEW_LAYER else "table",
            *_get_relation_stats(relations[name]),
        )

    return create_local_table(
        spark, run_concurrently(spark, summarise_relation, RELATIONS), SUMMARY_SCHEMA
    )


def publish_layers(release: Release, data_dir: DataDir) -> dict[str, DataFrame]:
    """Write every relation to a release and validate primary and foreign keys."""
    relations = _publish_relations(release, data_dir, list(RELATIONS))
    validate_keys(relations)
    return relations


def mart_from_star(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the mart by joining the published fact table to its three dimensions, including any later corrections.

    All fact rows are kept, with nulls for unmatched dimensions. The warehouse at `warehouse_dir` is not
    modified; if omitted, the star schema is first published from the raw surveys.
    """
    warehouse = Warehouse(spark, warehouse_dir or new_work_folder(spark, "warehouse"))
    if not warehouse_dir:
        with warehouse.release() as release:
            _publish_relations(release, data_dir, list(STAR_RELATIONS))
    return respondents.build_mart_from_star(
        *(
            warehouse.read_table(layer, name)
            for name, (layer, _) in STAR_RELATIONS.items()
        )
    )


def validate_keys(tables: Mapping[str, DataFrame]) -> None:
    """Raise ValueError on null keys, duplicate primary keys or orphaned foreign keys. All checks share one shuffle."""
    foreign_keys = ", ".join(
        f"'{name}', {key}" for name, key in FACT_DIMENSIONS.items()
    )
    key_dfs = [
        tables["fct_outcome"].selectExpr(
            f"stack({len(FACT_DIMENSIONS)}, {foreign_keys}) AS (name, key)", "0 AS held"
        ),
        *(
            tables[name].selectExpr(
                f"'{name}' AS name", f"CAST({key} AS STRING) AS key", "1 AS held"
            )
            for name, key in PRIMARY_KEYS.items()
        ),
    ]
    key_counts = (
        union_sources(key_dfs).groupBy("name", "key").agg(expr("sum(held) AS held"))
    )
    violation_type = expr(
        "CASE WHEN key IS NULL THEN 'null' WHEN held = 0 THEN 'missing' ELSE 'repeated' END AS problem"
    )
    violations = sorted(
        key_counts.filter("held != 1 OR key IS NULL")
        .groupBy("name", violation_type)
        .count()
        .collect()
    )
    if violations:
        raise ValueError(
            "Broken keys: "
            + "; ".join(f"{count} {kind} in {name}" for name, kind, count in violations)
        )


def _publish_relations(
    release: Release, data_dir: DataDir, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Publish the named relations.

    Each survey is assigned record IDs and written once, to an intermediate table that its staging
    view, the star schema and the mart all read.
    """
    spark = release.spark

    def stage_survey(name: str) -> DataFrame:
        return release.publish(
            lambda: SURVEYS[name][1](spark, data_dir), "intermediate", name
        )

    staged = dict(
        zip(SURVEYS, run_concurrently(spark, stage_survey, SURVEYS), strict=True)
    )
    respondents_df = respondents.build_respondents_from_staging(
        {source: staged[f"stg_{source}"] for source in respondents.DECODERS}
    )

    def build_relation(name: str) -> DataFrame:
        _, builder = RELATIONS[name]
        if name in RAW_DERIVED_RELATIONS:
            return builder(spark, data_dir)
        return staged[name] if name in staged else builder(respondents_df)

    def publish_relation(name: str) -> DataFrame:
        return release.publish(lambda: build_relation(name), RELATIONS[name][0], name)

    return dict(
        zip(names, run_concurrently(spark, publish_relation, names), strict=True)
    )


def _get_relation_stats(df: DataFrame) -> tuple[int, int, int]:
    null_count_expr = " + ".join(
        f"count_if({quoted(name)} IS NULL)" for name in df.columns
    )
    row_count, null_cells = df.selectExpr("count(*)", null_count_expr).first()
    return row_count, len(df.columns), null_cells
