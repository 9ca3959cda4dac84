"""Training, scoring and versioning of the dense network and its linear baseline."""
