"""Training data preparation and random forest fitting, validation and release."""

from tallygrove.plans.training.forests import (
    cross_validate_forest,
    explain_fitted_forest,
    fit_forest,
    forest_top_features,
    source_holdout_validation,
)
from tallygrove.plans.training.preparation import (
    approx_feature_medians,
    balanced_weights,
    explanation_sample,
    feature_medians,
    fold_medians,
    stratified_folds,
    training_matrix,
)
from tallygrove.plans.training.releases import publish_model, raw_to_scores, train_model

__all__ = [
    "approx_feature_medians",
    "balanced_weights",
    "cross_validate_forest",
    "explain_fitted_forest",
    "explanation_sample",
    "feature_medians",
    "fit_forest",
    "fold_medians",
    "forest_top_features",
    "publish_model",
    "raw_to_scores",
    "source_holdout_validation",
    "stratified_folds",
    "train_model",
    "training_matrix",
]
