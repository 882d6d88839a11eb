"""ontime: airline on-time analytics as composable Spark DataFrame jobs.

Raw flight rows (CSV, Parquet or multi-line key/value text) become typed
flight tables, are cleaned, and are summarised into a route-month report
of delay, recovery, cancellation and diversion statistics.  The report can
be stored as a table partitioned by year and month and kept current with
keyed upserts, and it feeds trend, skew, ranking, validation and network
analyses.  Every step is a DataFrame-in, DataFrame-out function that runs
on Spark executors; nothing is collected to the driver.
"""

__version__ = "0.1.0"
