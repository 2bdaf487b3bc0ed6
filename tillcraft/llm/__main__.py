"""Command-line interface for the corpus queries: ``python -m tillcraft.llm <query> --source <folder>``."""

from tillcraft.cli import discover_jobs, main
from tillcraft.llm import queries

if __name__ == "__main__":
    main(offered=discover_jobs(queries))
