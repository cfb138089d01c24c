"""Random forest feature preparation, training, validation, persistence, scoring and explanation."""
