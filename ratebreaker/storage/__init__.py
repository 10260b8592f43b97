"""Storage for job output: Parquet tables updated through atomic commits."""
