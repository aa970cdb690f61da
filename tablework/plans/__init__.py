"""The jobs, one package per subject.

Each package has a ``queries`` module whose functions take a session and a folder of Parquet tables, and,
where SQL can state a result, a ``sql`` module with the DuckDB statements that the tests compare them with.
"""
