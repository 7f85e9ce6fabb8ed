"""tessera: text, flight, verse, bike-share and edit-feed analytics on Spark.

Every job is a function from DataFrames to DataFrames (or a Structured
Streaming query) built from Spark SQL expressions, so Catalyst sees the
whole plan: raw lines are parsed by column expressions, aggregates run with
partial (map-side) aggregation, and dimension joins are left to the planner,
which broadcasts a side only when its measured size allows it.
"""

__all__ = ["session", "storage"]
