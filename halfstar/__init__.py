"""Load, profile, split and predict movie ratings with Apache Spark."""
