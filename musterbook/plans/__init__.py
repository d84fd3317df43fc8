"""Batch jobs, grouped by topic. Each entry point takes a SparkSession and a path and returns a DataFrame."""
