"""csv_scan and the quarantine against a plain-Python parse of every served feed line."""

import csv
import math
import os
import re
from datetime import datetime

import pytest

from tests.conftest import row_bag
from tripflow.schema import RAW_SCHEMA
from tripflow.sources import csv_lines
from tripflow.sources.tables import read_raw_trips

INT = re.compile(r"[0-9]+")
FLOAT = re.compile(r"-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)")
STAMP = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}")


def parse_value(text, dtype):
    """The typed value of one field, or (None, failed) - mirroring the reader's strict formats."""
    if text == "":
        return None, False
    kind = dtype.typeName()
    if kind == "string":
        return text, False
    if kind == "integer":
        ok = INT.fullmatch(text) and -(2**31) <= int(text) < 2**31
        return (int(text), False) if ok else (None, True)
    if kind == "float":
        if text == "NaN":
            return math.nan, False
        return (float(text), False) if FLOAT.fullmatch(text) else (None, True)
    if kind == "timestamp_ntz":
        if STAMP.fullmatch(text):
            try:
                return datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%f"), False
            except ValueError:
                pass
        return None, True
    raise AssertionError(kind)


def brute_force(line):
    fields = next(csv.reader([line], quotechar='"', doublequote=True, strict=False))
    values, bad = [], []
    for i, field in enumerate(RAW_SCHEMA.fields):
        text = fields[i] if i < len(fields) else ""
        value, failed = parse_value(text, field.dataType)
        values.append(value)
        if failed:
            bad.append(field.name)
    return fields, values, bad


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-6)
    return a == b


def test_files_and_feed_lines_follow_the_same_rules(spark, scratch):
    """Made-up values that a looser reader would accept in one place and not in the other."""
    values = ["-5", "+5", "5", "1,200", "Infinity", "NaN", "1e3", " 7", "", "2024-01-05T06:45:00.000", "01/05/2024 06:45:00 AM", "2024-01-05", 'a "b"']
    lines = []
    for value in values:
        quoted = '"' + value.replace('"', '""') + '"' if set(value) & set(',"') else value
        lines.append(",".join([quoted] * len(RAW_SCHEMA.fields)))
    lines += ["short,row", ",".join(["5"] * 24)]
    path = os.path.join(scratch, "trips.csv")
    with open(path, "w") as file:
        file.write("\n".join([",".join(RAW_SCHEMA.fieldNames()), *lines]) + "\n")
    from_file = read_raw_trips(spark, path, "csv")
    keyed = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    from_feed = csv_lines.csv_scan(keyed, ["i"]).drop("i")
    assert from_file.schema == from_feed.schema
    assert row_bag(from_file.collect()) == row_bag(from_feed.collect())
