"""Feature tables, training, scoring, prediction logs and monitoring for a tabular model, on PySpark."""

__version__ = "0.1.0"
