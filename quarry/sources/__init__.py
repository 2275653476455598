"""Reading inputs: Parquet tables, CSV files and catalog tables."""

from quarry.sources.catalog import append, create_table, scan
from quarry.sources.csv import read_csv
from quarry.sources.tables import read_table, table_glob, table_path

__all__ = ["append", "create_table", "read_csv", "read_table", "scan", "table_glob", "table_path"]
