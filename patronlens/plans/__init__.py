"""Predefined analyses over a directory of the tables defined in :mod:`patronlens.sources.tables`.

Each analysis takes ``(spark, data_dir)`` and returns a flat DataFrame, with arrays as comma-separated strings.
Those that also write output accept an ``output_path``, which defaults to the application's scratch directory.
Ids are always matched exactly and sorted by code point.

Each module has a ``*_sql`` counterpart with equivalent DuckDB queries, which the tests use as a reference.
"""
