"""fundline: feed ingestion, data-quality gating, delivery and point-in-time fund
reporting as Spark DataFrame operators.

Subpackages:

- ``sources``   readers for delimited feed files, JSON API bodies, JDBC and SQL text
- ``sinks``     delimited, Parquet, dated and versioned file outputs; JDBC loads; message batches
- ``operators`` table operators: shaping, joins, ordering, windows, set operations,
                validation, manifests, templates and run audit
- ``functions`` column expressions shared by the operators
- ``plans``     end-to-end jobs: fund reports, feed load and extract jobs, trades
- ``streaming`` the load job and run status on Structured Streaming
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
