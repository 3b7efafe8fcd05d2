"""The four studies. In each package:

- the analysis modules define the DataFrame transformations;
- ``jobs`` runs the study end to end, from a data directory to an output directory;
- ``queries`` exposes every result as a function of ``(spark, data_dir)``;
- ``duckdb_sql`` provides equivalent SQL queries, used as a reference in tests.
"""
