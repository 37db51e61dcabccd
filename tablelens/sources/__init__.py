"""Inputs: Parquet tables by name and headed CSV files stored as raw lines."""

from tablelens.sources.csv_lines import CsvParse, infer_column_types, parse_csv_lines, read_csv_files
from tablelens.sources.tables import read_table

__all__ = ["CsvParse", "infer_column_types", "parse_csv_lines", "read_csv_files", "read_table"]
