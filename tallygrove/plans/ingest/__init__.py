"""Ingest fetched files into typed raw tables and run data quality checks."""

from tallygrove.plans.ingest.quality import (
    clamp_trait_scores,
    codebook_audit,
    staging_attrition,
    survey_moments,
)
from tallygrove.plans.ingest.questionnaires import (
    ingest_questionnaire_archives,
    score_questionnaire,
)
from tallygrove.plans.ingest.raw_layer import load_raw_tables
from tallygrove.plans.ingest.survey_files import (
    infer_file_schemas,
    ingest_couples_files,
    ingest_trait_files,
)

__all__ = [
    "clamp_trait_scores",
    "codebook_audit",
    "infer_file_schemas",
    "ingest_couples_files",
    "ingest_questionnaire_archives",
    "ingest_trait_files",
    "load_raw_tables",
    "score_questionnaire",
    "staging_attrition",
    "survey_moments",
]
