"""Queries and batch jobs, organized by subject area.

A query is a function ``(spark, source, **options)`` that returns a DataFrame. A job also takes a ``target`` directory,
publishes tables there and returns its main result. ``source`` is a directory of tables, an upstream job's target, or a
:class:`~tillcraft.World`. The ``sql`` directories hold equivalent DuckDB reference queries used by the tests.
"""
