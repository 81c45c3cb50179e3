"""Writers: Parquet (plain, partitioned, sorted), CSV, keyed (bucketed) and catalog tables."""
