"""Spark ML usage models: training, selection, retraining and explainability."""
