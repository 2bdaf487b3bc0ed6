"""Profiling reports for reconciling a dataset before and after a load or transformation."""
