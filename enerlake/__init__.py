"""Spark jobs for regional electricity, self-consumption and socioeconomic data.

The package ingests CSV deliveries and JSON feed responses, keeps the current
version of every business key, joins the daily tables into an energy feature
table, fits and explains boosted-tree models, and reports on data quality.
Every job is a function from DataFrames (or table folders) to DataFrames, so
Catalyst plans the whole job and nothing passes through the Spark driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming"]
