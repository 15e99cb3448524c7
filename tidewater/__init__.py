"""tidewater: batch and streaming data jobs on Spark DataFrames.

The package groups reusable pieces by role:

* ``sources``   - readers for tables, text, CSV, JSON, JDBC and message logs;
* ``sinks``     - writers for Parquet reports, snapshots, text, JDBC and streams;
* ``functions`` - ``Column`` helpers (labels, hashing, casting, formatting, time);
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (ranking, medians,
  lookups, quality checks);
* ``streaming`` - Structured Streaming jobs (windows, rolling counts, upserts);
* ``plans``     - end-to-end jobs that read tables and return result frames.
"""

__version__ = "0.1.0"
