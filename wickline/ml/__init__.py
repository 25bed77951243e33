"""Spark ML stages that transform bars into signals and are fitted, saved and loaded as a single `Pipeline`."""
