"""Validation, scoring and logging of prediction requests."""
