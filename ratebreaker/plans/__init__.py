"""Predefined jobs and reports over a directory of tables, each a function of `(spark, data_dir)`.

Plans apply the library's operators to the tables in `ratebreaker.sources.tables`. Streaming plans
replay recorded traffic through the production job. Any output is written to a new directory
under `spark.checkpoint.dir`.

Most plans have a companion constant with a DuckDB SQL reference query for the default parameters.
The query defines the expected result without regard to scale, and tests check the plan against it.
"""
