"""Data sources and sinks: table schemas, worlds, workspaces, CSV files and databases."""
