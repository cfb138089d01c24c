"""Build the staging layer, star schema and feature mart from raw surveys and statistics."""

from tallygrove.plans.warehouse.build import build_warehouse, mart_from_star
from tallygrove.plans.warehouse.downloads import downloads_to_warehouse
from tallygrove.plans.warehouse.edited_star import (
    mart_from_edited_star,
    star_contradictions,
    star_key_audit,
)
from tallygrove.plans.warehouse.population import dim_context, dim_trait_norms
from tallygrove.plans.warehouse.respondents import (
    dim_person,
    dim_personality,
    dim_relationship,
    fct_outcome,
    mart_features,
)
from tallygrove.plans.warehouse.staging import (
    stg_couples,
    stg_factor_scores,
    stg_marriage,
    stg_social,
    stg_trait,
)

__all__ = [
    "build_warehouse",
    "dim_context",
    "dim_person",
    "dim_personality",
    "dim_relationship",
    "dim_trait_norms",
    "downloads_to_warehouse",
    "fct_outcome",
    "mart_features",
    "mart_from_edited_star",
    "mart_from_star",
    "star_contradictions",
    "star_key_audit",
    "stg_couples",
    "stg_factor_scores",
    "stg_marriage",
    "stg_social",
    "stg_trait",
]
