"""Validation, scoring and explanation of user requests."""

from tallygrove.plans.scoring.assessment import assess_requests
from tallygrove.plans.scoring.explanations import (
    feature_effect_curves,
    reason_codes,
    request_contributions,
    top_contributions,
)
from tallygrove.plans.scoring.form import encode_requests, validate_requests
from tallygrove.plans.scoring.profiles import (
    profile_percentiles,
    profile_vs_measured_norm,
    profile_vs_norm,
)
from tallygrove.plans.scoring.published import score_from_warehouse
from tallygrove.plans.scoring.scores import (
    request_context,
    request_scores,
    score_changes,
    what_if_scores,
)

__all__ = [
    "assess_requests",
    "encode_requests",
    "feature_effect_curves",
    "profile_percentiles",
    "profile_vs_measured_norm",
    "profile_vs_norm",
    "reason_codes",
    "request_context",
    "request_contributions",
    "request_scores",
    "score_changes",
    "score_from_warehouse",
    "top_contributions",
    "validate_requests",
    "what_if_scores",
]
