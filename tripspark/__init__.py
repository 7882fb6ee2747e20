"""tripspark: a PySpark analytics engine for urban taxi-trip behaviour.

Raw monthly trip records, a zone lookup, hourly weather documents and zone
polygons are cleaned by named rules, enriched with duration, tip-rate, speed,
calendar and weather features, modelled as a star schema, and served through a
catalogue of filtered dashboard queries, insight metrics, profiling statistics,
repeatable samples, clustering with quality indexes and zone map payloads.

Every operator is a DataFrame -> DataFrame function, so Catalyst sees the whole
chain and prunes columns, pushes filters into the Parquet scan and plans
broadcast joins for the small dimensions.
"""

__version__ = "0.1.0"
