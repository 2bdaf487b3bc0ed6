"""Batch jobs that load or transform a dataset. Each target folder is itself a ``World``, so jobs can be chained."""
