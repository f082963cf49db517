"""Output sinks for Parquet tables, the catalog, CSV exports and SQL databases. Sinks never delete files."""
