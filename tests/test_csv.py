"""CSV export lines: the distributed parser against a plain state-machine parser."""

import os
import re

import pandas as pd
import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tablelens.plans import csv_jobs
from tablelens.plans.catalog import DATA_SCHEMA
from tablelens.sources.csv_lines import NULL_TOKENS, infer_column_types, parse_csv_lines

INT = re.compile(r"-?[0-9]+")
DEC = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


def split_line(line: str):
    """Fields of one CSV line, or None when its quoting is broken."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            fields.append("".join(buf))
            if i == n:
                return fields
            if line[i] != ",":
                return None
            i += 1
        else:
            j = i
            while j < n and line[j] != ",":
                if line[j] == '"':
                    return None
                j += 1
            fields.append(line[i:j])
            if j == n:
                return fields
            i = j + 1


def brute_parse(lines: pd.DataFrame):
    lines = lines.drop_duplicates(["file_name", "line_no"])
    good, bad = {}, set()
    for f, no, text in zip(lines["file_name"], lines["line_no"], lines["line"]):
        text = text[:-1] if text.endswith("\r") else text
        if no == 1 or text == "":
            continue
        fields = split_line(text)
        if fields is None or len(fields) != len(DATA_SCHEMA.fields):
            bad.add((f, no))
            continue
        row, ok = [], True
        for value, field in zip(fields, DATA_SCHEMA.fields):
            value = None if value in NULL_TOKENS else value
            kind = field.dataType.typeName()
            if value is not None and kind == "long":
                ok &= bool(INT.fullmatch(value))
                value = int(value) if ok else None
            elif value is not None and kind == "double":
                ok &= bool(DEC.fullmatch(value))
                value = float(value) if ok else None
            row.append(value)
        if ok:
            good[(f, no)] = tuple(row)
        else:
            bad.add((f, no))
    return good, bad


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_catalog_csv_load_matches_plain_parser(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    lines = pd.read_parquet(os.path.join(folder, "catalog_csv_lines.parquet"))
    good, bad = brute_parse(lines)
    got = {(r[0], r[1]): tuple(r[2:]) for r in csv_jobs.catalog_csv_load(spark, folder).collect()}
    assert set(got) == set(good)
    for key, row in good.items():
        assert got[key] == row, key
    parsed = parse_csv_lines(spark.read.parquet(os.path.join(folder, "catalog_csv_lines.parquet")), DATA_SCHEMA)
    quarantined = {(r["file_name"], r["line_no"]) for r in parsed.quarantine.collect()}
    assert quarantined == bad
    assert all(r["reason"] for r in parsed.quarantine.collect())


def test_csv_column_types(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = {r["column_name"]: r["inferred_type"] for r in csv_jobs.csv_column_types(spark, folder).collect()}
    want = {f.name: {"long": "bigint", "double": "double", "string": "string"}[f.dataType.typeName()] for f in DATA_SCHEMA.fields}
    lines = pd.read_parquet(os.path.join(folder, "catalog_csv_lines.parquet")).drop_duplicates(["file_name", "line_no"])
    columns = {name: [] for name in want}
    for no, text in zip(lines["line_no"], lines["line"]):
        text = text.rstrip("\r") if text.endswith("\r") else text
        fields = split_line(text) if no != 1 and text else None
        if fields and len(fields) == len(want):
            for name, value in zip(want, fields):
                if value not in NULL_TOKENS:
                    columns[name].append(value)
    for name, values in columns.items():
        if not values:
            expected = "double"
        elif all(INT.fullmatch(v) for v in values):
            expected = "bigint"
        elif all(DEC.fullmatch(v) for v in values):
            expected = "double"
        else:
            expected = "string"
        assert got[name] == expected, name


def test_csv_rules_on_handmade_lines(spark):
    # Made-up export lines for the test: quoting, missing tokens, a leading blank kept,
    # a short line, an extra field and a carriage return.
    rows = [
        ("f.csv", 1, "a,b,c"),
        ("f.csv", 2, 'NA, B,"x ""y"", z"'),
        ("f.csv", 3, "1,C,w\r"),
        ("f.csv", 4, ""),
        ("f.csv", 5, "2,D"),
        ("f.csv", 6, "3,E,v,extra"),
        ("f.csv", 7, "x,F,u"),
        ("f.csv", 3, "1,C,w\r"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    schema = StructType([StructField("a", LongType()), StructField("b", StringType()), StructField("c", StringType())])
    parsed = parse_csv_lines(lines, schema)
    got = sorted(tuple(r) for r in parsed.rows.collect())
    assert got == [("f.csv", 2, None, " B", 'x "y", z'), ("f.csv", 3, 1, "C", "w")]
    reasons = {r["line_no"]: r["reason"] for r in parsed.quarantine.collect()}
    assert set(reasons) == {5, 6, 7}
    types = {r["column_name"]: r["inferred_type"] for r in infer_column_types(lines).collect()}
    assert types == {"a": "string", "b": "string", "c": "string"}


def test_csv_files_match_the_lines_parser(spark, data_root, scratch):
    """Export lines written back as real CSV files read the same as the lines parser."""
    folder = os.path.join(data_root, "sf0.001")
    lines = pd.read_parquet(os.path.join(folder, "catalog_csv_lines.parquet")).drop_duplicates(["file_name", "line_no"])
    lines = lines.sort_values(["file_name", "line_no"])
    good, _ = brute_parse(lines)
    kept_files = []
    for name, part in lines.groupby("file_name"):
        texts = [t[:-1] if t.endswith("\r") else t for t in part["line"]]
        # Only files whose lines are all well-formed and non-empty, so line numbers map 1:1 to records.
        body = [(no, t) for no, t in zip(part["line_no"], texts) if no != 1]
        if all((name, no) in good for no, _ in body):
            with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="\n") as fh:
                fh.write("\n".join(texts) + "\n")
            kept_files.append(name)
    assert kept_files
    from tablelens.sources.csv_lines import read_csv_files

    parsed = read_csv_files(spark, scratch, DATA_SCHEMA)
    def order(row):
        return tuple((x is None, str(x)) for x in row)

    got = sorted((tuple(r)[1:] for r in parsed.rows.collect()), key=order)
    want = sorted((v for (f, _), v in good.items() if f in kept_files), key=order)
    assert got == want
    assert parsed.quarantine.count() == 0


def test_csv_files_quarantine_and_inference(spark, scratch):
    # Made-up CSV content for the test: a numeric column with a missing token, a quoted
    # field with a comma and doubled quotes, and one record with an extra field.
    path = os.path.join(scratch, "t.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('a,b,c\nNA, B,"x ""y"", z"\n1,C,w\n2,D,v,extra\n')
    from tablelens.sources.csv_lines import read_csv_files

    parsed = read_csv_files(spark, path)
    rows = {r["b"]: (r["a"], r["c"]) for r in parsed.rows.collect()}
    assert rows == {" B": (None, 'x "y", z'), "C": (1, "w")}
    assert parsed.rows.schema["a"].dataType.typeName() == "long"
    assert [r["reason"] for r in parsed.quarantine.collect()] == ["malformed record"]


def test_records_with_unparseable_numbers_keep_their_text(spark, scratch):
    # Made-up CSV content for the test.
    path = os.path.join(scratch, "t.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('a,b\n1,x\nabc," say ""hi"", now"\n')
    from tablelens.sources.csv_lines import read_csv_files

    parsed = read_csv_files(spark, path, StructType([StructField("a", LongType()), StructField("b", StringType())]))
    rejected = parsed.quarantine.collect()
    assert [(r["line"], r["reason"]) for r in rejected] == [('abc," say ""hi"", now"', "unparseable number in a")]
    assert [(r["a"], r["b"]) for r in parsed.rows.collect()] == [(1, "x")]
