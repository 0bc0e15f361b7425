"""Whole batch jobs; each takes a SparkSession and a folder of tables."""
