"""tesserae: raw listening logs and tennis results turned into checked star schemas on Spark.

The package reads raw tables, stages them as typed copies, builds fact and dimension
tables, keyed query tables and reports, checks data quality, and loads incrementally
with Structured Streaming. Everything is expressed with the DataFrame and SQL APIs.
"""

__version__ = "0.1.0"
