"""Model training and scoring: splits, feature preparation, pipelines, metrics."""
