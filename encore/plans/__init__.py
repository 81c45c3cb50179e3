"""Named jobs over the service's tables. Each job function takes (spark, root), where root is
the folder holding event_log, song_records and event_csv_lines as Parquet, and returns a
DataFrame. Expected-result SQL (DuckDB dialect, over views named after the tables) sits next to
jobs whose result SQL can state, for tests.
"""
