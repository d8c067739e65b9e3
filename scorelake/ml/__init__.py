"""Model training, evaluation and experiment tracking utilities shared across sports."""
