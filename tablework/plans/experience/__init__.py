"""Experience level modelling: ordinal models, hyperparameter tuning, explanations and feature importance."""
