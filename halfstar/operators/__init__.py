"""Reusable DataFrame transformations: joins, ranking, aggregation, profiling, distributions, splits and checks."""
