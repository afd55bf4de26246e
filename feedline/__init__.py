"""feedline: Spark-native ingestion of crime-record and log-message feeds.

The library turns raw topic captures (CSV incident lines and gzip-packed JSON log
envelopes), CSV export files and log file trees into typed, time-partitioned
tables, routes bad input to dead-letter tables, keeps running totals, and
offers the audit and report jobs a data team runs over those tables.  The same
DataFrame transforms serve batch backfills and Structured Streaming.
"""

__version__ = "0.1.0"
