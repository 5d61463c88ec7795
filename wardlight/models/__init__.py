"""Risk models on Spark ML: boosted trees, calibration, validation, hyperparameter search and persistence."""
