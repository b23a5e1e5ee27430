"""tripkit: taxi-trip data engineering on Apache Spark.

Loads monthly trip files (Parquet, CSV text, paged JSON, message topics),
keeps tables idempotent, deduplicates and enriches trips, maintains
incremental layered reports, runs data-quality checks, answers revenue and
zone questions and aggregates ride streams in event-time windows.

Every job is a DataFrame plan: Catalyst prunes columns, pushes filters into
the Parquet scans and picks the join strategy; the library never collects
fact rows to the driver.
"""

__version__ = "0.1.0"
