"""nightjar: nightly BI extracts and their run audit, as Spark DataFrame jobs.

Sub-packages:

* ``sources``   -- table, console-log, schedule, syslog and JDBC readers
* ``functions`` -- column expressions (normalisation, dates, log-line grammar)
* ``operators`` -- DataFrame -> DataFrame building blocks (windows, current
                   lines, sales rows, range anti-joins, prefix counts, ...)
* ``sinks``     -- spreadsheet-sized CSV, typed Parquet snapshots, publishing,
                   heartbeat files, merge-on-read tables
* ``plans``     -- the jobs and reports, each a function of (spark, tables_dir)
* ``streaming`` -- Structured Streaming variants of the audit and merge jobs
"""

__version__ = "0.1.0"
