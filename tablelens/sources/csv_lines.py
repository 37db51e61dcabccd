"""Headed CSV files held as one row per physical line: (file name, line number, text).

Parsing is done with column expressions only, so it runs inside Spark tasks with no
Python per row:

* a trailing carriage return is removed and empty lines are skipped;
* line 1 of every file is its header;
* a file delivered twice (identical (file, line number) rows) counts once;
* fields are comma separated; a field in double quotes may hold commas, and two double
  quotes inside it stand for one;
* a field exactly equal to a missing-value token becomes NULL; nothing is trimmed;
* a line that breaks the quoting rules, has the wrong field count or holds a number that
  does not parse as its column's type is quarantined with a reason instead of loaded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, StringType, StructField, StructType

from tablelens.session import materialize

# Field texts read as missing values.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "nan", "NaN", "-nan", "None", "#N/A")

_FIELD = r'"(?:[^"]|"")*+"|[^,"]*+'
LINE_PATTERN = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+$"
FIELD_PATTERN = rf",({_FIELD})"
INTEGER_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


@dataclass(frozen=True)
class CsvParse:
    """Typed rows and quarantined lines of one parse."""

    rows: DataFrame
    quarantine: DataFrame


def clean_lines(lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no", text_col: str = "line") -> DataFrame:
    """One copy of each (file, line number), carriage return removed, empty lines dropped."""
    out = lines.dropDuplicates([file_col, line_no_col])
    out = out.withColumn(text_col, F.regexp_replace(F.col(text_col), "\r$", ""))
    return out.where(F.length(text_col) > 0)


def _unquote(f: Column) -> Column:
    inner = f.substr(F.lit(2), F.length(f) - 2)
    return F.when(f.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(f)


def fields_of(text: Column) -> Column:
    """Unquoted field texts of a well-formed CSV line; NULL when the quoting is broken.

    Each match consumes the comma before its field (the line gets one in front), so an
    empty first field cannot make the scan skip a separator.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)
    return F.when(text.rlike(LINE_PATTERN), F.transform(raw, _unquote))


def _null_token(f: Column, tokens: Sequence[str]) -> Column:
    return F.when(~f.isin(list(tokens)), f)


def _typed(f: Column, dtype) -> tuple[Column, Column]:
    """(value, parses) for one field text already mapped to NULL when missing."""
    if isinstance(dtype, (LongType, IntegerType)):
        value = f.try_cast(dtype)
        return value, f.isNull() | (f.rlike(INTEGER_PATTERN) & value.isNotNull())
    if isinstance(dtype, (DoubleType, FloatType)):
        value = f.try_cast(dtype)
        return value, f.isNull() | (f.rlike(DECIMAL_PATTERN) & value.isNotNull())
    return f, F.lit(True)


def parse_csv_lines(
    lines: DataFrame,
    schema: StructType,
    null_tokens: Sequence[str] = NULL_TOKENS,
    file_col: str = "file_name",
    line_no_col: str = "line_no",
    text_col: str = "line",
    deduplicate: bool = True,
) -> CsvParse:
    """Parse data lines into ``schema`` typed rows plus a quarantine of rejected lines.

    ``rows`` holds file name, line number and the schema's columns; ``quarantine`` holds
    file name, line number, the line and a reason. Both derive from one parsed frame;
    write them in one job (see ``write_parse``) to read the lines once.
    """
    parsed = parse_frame(lines, schema, null_tokens, file_col, line_no_col, text_col, deduplicate)
    return split_parse(parsed, schema, file_col, line_no_col, text_col)


def parse_frame(
    lines: DataFrame,
    schema: StructType,
    null_tokens: Sequence[str] = NULL_TOKENS,
    file_col: str = "file_name",
    line_no_col: str = "line_no",
    text_col: str = "line",
    deduplicate: bool = True,
) -> DataFrame:
    """Every data line with its typed values and a ``reason`` (NULL when the line loads)."""
    data = clean_lines(lines, file_col, line_no_col, text_col) if deduplicate else lines.withColumn(
        text_col, F.regexp_replace(F.col(text_col), "\r$", "")
    ).where(F.length(text_col) > 0)
    data = data.where(F.col(line_no_col) != 1)
    fields = data.select(file_col, line_no_col, text_col, fields_of(F.col(text_col)).alias("__f"))
    n = len(schema.fields)
    values, checks = [], []
    for i, field in enumerate(schema.fields):
        f = _null_token(F.try_element_at(F.col("__f"), F.lit(i + 1)), null_tokens)
        value, ok = _typed(f, field.dataType)
        values.append(value.alias(field.name))
        checks.append(F.when(~ok, F.lit(field.name)))
    bad_cols = F.array_compact(F.array(*checks))
    reason = (
        F.when(F.col("__f").isNull(), F.lit("malformed quoting"))
        .when(F.size("__f") != n, F.concat(F.lit("expected "), F.lit(str(n)), F.lit(" fields, found "), F.size("__f").cast("string")))
        .when(F.size(bad_cols) > 0, F.concat(F.lit("unparseable number in "), F.array_join(bad_cols, ",")))
    )
    return fields.select(file_col, line_no_col, text_col, reason.alias("reason"), F.struct(*values).alias("__row"))


def split_parse(parsed: DataFrame, schema: StructType, file_col: str = "file_name", line_no_col: str = "line_no", text_col: str = "line") -> CsvParse:
    rows = parsed.where(F.col("reason").isNull()).select(file_col, line_no_col, *[F.col(f"__row.{f.name}").alias(f.name) for f in schema.fields])
    quarantine = parsed.where(F.col("reason").isNotNull()).select(file_col, line_no_col, text_col, "reason")
    return CsvParse(rows, quarantine)


def write_parse(parsed: DataFrame, schema: StructType, folder: str, file_col: str = "file_name", line_no_col: str = "line_no", text_col: str = "line") -> CsvParse:
    """Write loaded rows and quarantined lines in one pass over the lines, then read them back."""
    out = parsed.select(
        file_col,
        line_no_col,
        F.when(F.col("reason").isNotNull(), F.col(text_col)).alias(text_col),
        "reason",
        "__row",
        F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("quarantine")).alias("status"),
    )
    out.write.partitionBy("status").parquet(folder)
    stored = parsed.sparkSession.read.schema(out.schema).parquet(folder)  # without a data line there is no file to tell
    loaded = stored.where(F.col("status") == "loaded")
    rows = loaded.select(file_col, line_no_col, *[F.col(f"__row.{f.name}").alias(f.name) for f in schema.fields])
    bad = stored.where(F.col("status") == "quarantine").select(file_col, line_no_col, text_col, "reason")
    return CsvParse(rows, bad)


def header_names(lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no", text_col: str = "line") -> list[str]:
    """Column names from line 1 of the first file (all files are expected to share it)."""
    first = lines.where(F.col(line_no_col) == 1).select(F.min_by(F.col(text_col), F.col(file_col)).alias("h")).first()
    if first is None or first["h"] is None:
        raise ValueError("no header line found")
    text = F.regexp_replace(F.lit(first["h"]), "\r$", "")
    names = lines.sparkSession.range(1).select(fields_of(text).alias("f")).first()["f"]
    if names is None:
        raise ValueError("header line is not valid CSV")
    return list(names)


def infer_column_types(
    lines: DataFrame,
    null_tokens: Sequence[str] = NULL_TOKENS,
    file_col: str = "file_name",
    line_no_col: str = "line_no",
    text_col: str = "line",
) -> DataFrame:
    """Type of each header column as a reader given no schema would infer it.

    Over data lines with the header's field count, ignoring missing tokens: 'bigint' if
    every field is an optional minus and digits, else 'double' if every field is a
    decimal number (optionally with an exponent), else 'string'; a column with no
    present field is 'double'. One map-side aggregation over the lines.
    """
    names = header_names(lines, file_col, line_no_col, text_col)
    n = len(names)
    # A repeated line cannot change the inferred types, so no deduplication (and no shuffle) is needed.
    text = F.regexp_replace(F.col(text_col), "\r$", "")
    data = lines.where((F.col(line_no_col) != 1) & (F.length(text) > 0))
    fields = data.select(fields_of(text).alias("__f")).where(F.col("__f").isNotNull() & (F.size("__f") == n))
    aggs = []
    for i in range(n):
        f = _null_token(F.try_element_at(F.col("__f"), F.lit(i + 1)), null_tokens)
        aggs += [
            F.count(f).alias(f"c{i}"),
            F.count_if(f.isNotNull() & ~f.rlike(INTEGER_PATTERN)).alias(f"i{i}"),
            F.count_if(f.isNotNull() & ~f.rlike(DECIMAL_PATTERN)).alias(f"d{i}"),
        ]
    one = fields.agg(*aggs)
    structs = []
    for i, name in enumerate(names):
        kind = (
            F.when(F.col(f"c{i}") == 0, F.lit("double"))
            .when(F.col(f"i{i}") == 0, F.lit("bigint"))
            .when(F.col(f"d{i}") == 0, F.lit("double"))
            .otherwise(F.lit("string"))
        )
        structs.append(F.struct(F.lit(i + 1).cast("int").alias("position"), F.lit(name).alias("column_name"), kind.alias("inferred_type")))
    return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def read_csv_files(
    spark,
    path: str,
    schema: StructType | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> CsvParse:
    """Read headed CSV files from storage with the same rules as the lines parser.

    Spark's CSV reader splits the files in parallel (double-quote quoting, doubled quotes
    inside, leading blanks kept) and reads every field as text; missing-value tokens then
    become NULL. With ``schema`` each field must parse as its column's type; without it the
    types are inferred in one aggregation (bigint, else double, else string). Records the
    reader cannot split into the header's fields, or with unparseable numbers, go to the
    quarantine with the file name and a reason.
    """
    corrupt = "__corrupt"
    header = spark.read.option("header", True).option("escape", '"').csv(path).columns
    text_schema = StructType([StructField(c, StringType()) for c in header] + [StructField(corrupt, StringType())])
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", corrupt)
        .schema(text_schema)
        .csv(path)
        .withColumn("file_name", F.input_file_name())
    )
    # The reader only recognises a wrong field count when it parses every column, and
    # Spark prunes unused CSV columns per query; so the text records are read once, in
    # full, and written to the shared work folder before they are typed and split.
    raw = materialize(raw, "csv_files")
    fields = {c: _null_token(F.col(c), null_tokens) for c in header}
    if schema is None:
        aggs = []
        for i, c in enumerate(header):
            f = fields[c]
            aggs += [
                F.count(f).alias(f"c{i}"),
                F.count_if(f.isNotNull() & ~f.rlike(INTEGER_PATTERN)).alias(f"i{i}"),
                F.count_if(f.isNotNull() & ~f.rlike(DECIMAL_PATTERN)).alias(f"d{i}"),
            ]
        row = raw.where(F.col(corrupt).isNull()).agg(*aggs).first()
        types = []
        for i, c in enumerate(header):
            if row[f"c{i}"] == 0 or (row[f"i{i}"] != 0 and row[f"d{i}"] == 0):
                types.append(StructField(c, DoubleType()))
            elif row[f"i{i}"] == 0:
                types.append(StructField(c, LongType()))
            else:
                types.append(StructField(c, StringType()))
        schema = StructType(types)
    values, checks = [], []
    for field in schema.fields:
        value, ok = _typed(fields[field.name], field.dataType)
        values.append(value.alias(field.name))
        checks.append(F.when(~ok, F.lit(field.name)))
    bad_cols = F.array_compact(F.array(*checks))
    reason = F.when(F.col(corrupt).isNotNull(), F.lit("malformed record")).when(
        F.size(bad_cols) > 0, F.concat(F.lit("unparseable number in "), F.array_join(bad_cols, ","))
    )
    # Only a malformed record comes with its line; that of another rejected one is written anew from its fields.
    line = F.coalesce(F.col(corrupt), F.when(reason.isNotNull(), F.to_csv(F.struct(*header), {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})))
    parsed = raw.select("file_name", line.alias("line"), reason.alias("reason"), F.struct(*values).alias("__row"))
    rows = parsed.where(F.col("reason").isNull()).select("file_name", *[F.col(f"__row.{f.name}").alias(f.name) for f in schema.fields])
    quarantine = parsed.where(F.col("reason").isNotNull()).select("file_name", "line", "reason")
    return CsvParse(rows, quarantine)
