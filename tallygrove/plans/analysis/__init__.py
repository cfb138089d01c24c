"""Descriptive statistics and small statistical models for the surveys and the questionnaire."""

from tallygrove.plans.analysis.outcomes import (
    feature_correlations,
    feature_profile,
    label_balance,
    outcome_by_segment,
)
from tallygrove.plans.analysis.personality import (
    approx_trait_norms,
    item_components,
    item_reliability,
    norms_by_group,
)
from tallygrove.plans.analysis.surveys import (
    answer_frequencies,
    fit_outcome_logit,
    logistic_scores,
    outcome_trend,
    rake_social_weights,
    study_summaries,
)

__all__ = [
    "answer_frequencies",
    "approx_trait_norms",
    "feature_correlations",
    "feature_profile",
    "fit_outcome_logit",
    "item_components",
    "item_reliability",
    "label_balance",
    "logistic_scores",
    "norms_by_group",
    "outcome_by_segment",
    "outcome_trend",
    "rake_social_weights",
    "study_summaries",
]
