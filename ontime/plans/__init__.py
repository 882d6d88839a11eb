"""Runnable jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding one Parquet dataset per table
(``flights.parquet``, ``flight_updates.parquet``, ``flight_kv_lines.parquet``,
``airport_lookup.parquet``, ``carrier_lookup.parquet``).
"""
