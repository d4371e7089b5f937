"""Batch jobs, with one package per business domain.

Each package's `jobs` module contains the entry points, which take a SparkSession and an input
directory. The other modules contain the transformations, which take and return DataFrames.
"""
