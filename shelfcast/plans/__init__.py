"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is a directory of input tables (see ``sources.data_folder``). Queries that write take
an ``output`` directory, which defaults to a scratch directory kept for the application's lifetime.
Queries that need a model train one with ``PRODUCTION_SETTINGS`` unless other settings are given.
"""
