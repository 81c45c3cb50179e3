"""encore: Spark jobs for a music-streaming service's activity log and song catalog.

The package turns raw page-event logs, song catalog records and daily CSV exports into a
star schema (songplays, users, songs, artists, time), query-specific keyed tables and a set
of behavioural analyses. Every job is a chain of DataFrame / Spark SQL operations so that
Catalyst plans it and a cluster runs it; readers and writers are the only parts that touch
storage.

Layout:
    functions/  column expressions (time conversion, calendar parts, strict casts, UDF helpers)
    sources/    readers for the input tables, JSON trees, JSON staging and CSV text
    sinks/      Parquet / CSV writers, keyed and sorted layouts, catalog tables
    operators/  DataFrame-to-DataFrame building blocks (filters, joins, aggregates, windows,
                keyed loads, dense ids, integrity checks, sketches)
    plans/      the named jobs: star-schema loads, keyed tables and log analytics
    streaming/  Structured Streaming versions of the play load and hourly counts
"""

__all__ = ["session"]
