"""Batch scoring and quality reports for registered model versions."""
