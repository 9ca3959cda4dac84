"""Generic DataFrame transformations for arbitrary keys, features and horizons."""
