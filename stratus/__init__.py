"""Weather observation analytics on Spark.

Collect current-weather readings for a table of locations, ingest the JSON
messages of the topic into a flat observation table, check that table for
missing and out-of-range values, and build the daily report views. Every
function takes and returns DataFrames, so the same code runs on batch and
streaming input, on a laptop or a cluster.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
