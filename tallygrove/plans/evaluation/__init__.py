"""Evaluation of a saved model and monitoring of its scoring requests."""

from tallygrove.plans.evaluation.performance import (
    approx_roc_auc,
    band_calibration,
    f1_by_source,
    feature_influence,
    roc_auc_by_source,
    roc_curve,
)
from tallygrove.plans.evaluation.releases import compare_releases
from tallygrove.plans.evaluation.traffic import approx_daily_reach, request_drift

__all__ = [
    "approx_daily_reach",
    "approx_roc_auc",
    "band_calibration",
    "compare_releases",
    "f1_by_source",
    "feature_influence",
    "request_drift",
    "roc_auc_by_source",
    "roc_curve",
]
