"""Loading catalogue exports that arrive as headed CSV files stored line by line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.plans.catalog import DATA_SCHEMA
from tablelens.session import job_folder
from tablelens.sources.csv_lines import CsvParse, infer_column_types, parse_frame, write_parse
from tablelens.sources.tables import read_table


def load_catalog_lines(spark: SparkSession, lines: DataFrame, folder: str) -> CsvParse:
    """Parse export lines into typed catalogue rows, writing rows and quarantine under ``folder``."""
    return write_parse(parse_frame(lines, DATA_SCHEMA), DATA_SCHEMA, folder)


def catalog_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalogue rows from the CSV export lines; malformed lines are quarantined."""
    lines = read_table(spark, data_dir, "catalog_csv_lines")
    return load_catalog_lines(spark, lines, job_folder(spark, "catalog_csv_load")).rows


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each header column's type as inferred from the exports' values."""
    return infer_column_types(read_table(spark, data_dir, "catalog_csv_lines"))
