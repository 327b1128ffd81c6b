"""Structured Streaming jobs for incoming files and the live rating feed.

Each job stores its tables and checkpoint in one output directory, and recovers from it on restart without
data loss or duplicates. Results do not depend on micro-batch boundaries or arrival order.
"""
