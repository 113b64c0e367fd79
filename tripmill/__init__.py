"""tripmill: batch and streaming jobs that move metered-taxi trip files from a raw
landing zone through a cleaned, month-partitioned Parquet table into analytics
tables, using only Spark's DataFrame, SQL and Structured Streaming APIs.

Sub-packages:

- ``functions``: column expressions (time arithmetic, month windows, text parsing).
- ``operators``: DataFrame -> DataFrame transforms (cleaning rules, quality checks,
  analytics aggregates).
- ``sources``: readers for raw folders, monthly files, partitions and text exports.
- ``plans``: catalog management, writers and the end-to-end cleaning jobs.
- ``streaming``: incremental jobs over files arriving in the raw zone.
"""

__version__ = "0.1.0"
