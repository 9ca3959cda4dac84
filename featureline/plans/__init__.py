"""Credit scoring jobs, built from the generic operators.

Every job takes a SparkSession and the directory of its input tables, and returns its result as a DataFrame.
Jobs that write data also take an output directory, which defaults to a new scratch directory.
"""
