"""Drift detection for served features and model scores."""
