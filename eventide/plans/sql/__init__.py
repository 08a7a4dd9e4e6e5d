"""DuckDB statements stating what each job returns, one file per job, over views named after the tables."""

from pathlib import Path

SQL_DIR = Path(__file__).parent
