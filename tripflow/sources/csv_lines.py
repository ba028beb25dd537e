"""Parsing CSV trip lines held in a DataFrame column.

Downloaded pages arrive as text, so the CSV is parsed with ``from_csv`` inside
the plan: the line keeps its page keys next to the parsed row, and the work is
a native expression spread over all partitions. Each line is split into text
fields once; a field then becomes a value only if its text has the exact form
of its column type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.schema import RAW_COLUMNS, RAW_SCHEMA

SPLIT_OPTIONS = {"mode": "PERMISSIVE", "escape": '"'}
RAW_TEXT_DDL = ", ".join(f"`{c}` string" for c in RAW_COLUMNS)

# A double-quoted field, whose inner quotes are doubled; a quote opens a field only at its start.
_QUOTED_FIELD = r'(^|,)"(?:[^"]|"")*"'

# The only forms in which the feed writes a value; anything else is malformed.
VALUE_FORMS = {
    "int": r"\A[0-9]+\z",
    "float": r"\A(?:-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)|NaN)\z",
    "timestamp_ntz": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z",
}


def field_count(line: str | Column) -> Column:
    """Number of fields of a CSV line, honouring double-quoted fields."""
    c = F.col(line) if isinstance(line, str) else line
    unquoted = F.regexp_replace(c, _QUOTED_FIELD, "$1")
    return F.size(F.split(unquoted, ",", -1))


def typed_value(text: Column, data_type: T.DataType) -> Column:
    """A field's text as its column type; NULL if it is not written in the type's form."""
    if isinstance(data_type, T.StringType):
        return text
    kind = data_type.simpleString()
    return F.when(text.rlike(VALUE_FORMS[kind]), text.try_cast(data_type))


def typed_columns(prefix: str = "") -> list[Column]:
    """The raw trip columns from columns or fields of the same names that hold their texts."""
    return [typed_value(F.col(f"{prefix}`{f.name}`"), f.dataType).alias(f.name) for f in RAW_SCHEMA.fields]


def split_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """``lines`` with the 23 fields of each as a struct ``_t`` of texts; an empty field is NULL.

    The generator keeps Spark from repeating the split for every use of a field.
    """
    return lines.select("*", F.inline(F.array(F.struct(F.from_csv(F.col(line), RAW_TEXT_DDL, SPLIT_OPTIONS).alias("_t")))))


def csv_scan(lines: DataFrame, keys: list[str], line: str = "line") -> DataFrame:
    """Parse every line into the raw trip columns, keeping the given key columns.

    Fields are bound by position: missing trailing fields are NULL, extra fields
    are dropped, and a field that does not parse is NULL while the row stays.
    """
    return split_lines(lines, line).select(*keys, *typed_columns("_t."))


def csv_malformed_rows(lines: DataFrame, keys: list[str], line: str = "line") -> DataFrame:
    """Lines whose field count is not 23, or with a non-empty field that fails to parse.

    ``bad_columns`` lists, in schema order, the columns whose text did not
    parse as the column type. Lines that parse cleanly are not returned.
    """
    failures = []
    for field in RAW_SCHEMA.fields:
        text = F.col(f"_t.`{field.name}`")
        failures.append(F.when(text.isNotNull() & typed_value(text, field.dataType).isNull(), F.lit(field.name)))
    found = F.struct(
        field_count(line).alias("n_fields"),
        F.filter(F.array(*failures), lambda name: name.isNotNull()).alias("bad_columns"),
    )
    out = split_lines(lines, line).select(*keys, F.col(line).alias("line"), F.inline(F.array(found)))
    return out.where((F.col("n_fields") != len(RAW_COLUMNS)) | (F.size("bad_columns") > 0))
