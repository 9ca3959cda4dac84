"""Training set preparation and model training jobs."""
