"""Rating models: additive bias models, hyperparameter tuning and derived models."""
