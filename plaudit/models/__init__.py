"""Classifier training, persistence, inference and explainability."""
