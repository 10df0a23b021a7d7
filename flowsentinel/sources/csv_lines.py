"""Parsing landed CSV flow files that are stored as a table of lines.

A landed file is the set of its lines ordered by ``line_no``.  Line 1 is
the header and is ignored whatever it says; blank lines give nothing;
every other line gives one row.  Parsing happens JVM-side with
``from_csv`` (quote-aware, so a quoted comma stays inside its field), and
fields then bind by position to the fixed schema:

* missing fields are NULL and extra fields are dropped;
* an empty field, quoted or not, is NULL;
* text fields keep their text exactly (case, blanks, ``N/A``);
* a numeric field holds an optional sign and decimal digits only, within
  the column type's range, otherwise it is NULL.

``mode`` selects the read mode as Spark's CSV reader does: PERMISSIVE
keeps every line with bad fields as NULL, DROPMALFORMED drops lines whose
field count is not 12 or that carry an invalid number, FAILFAST raises on
the first such line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from flowsentinel.functions.timestamps import parse_flow_time
from flowsentinel.schema import FLOW_COLUMNS, FLOW_SCHEMA, NUMERIC_FIELD_TYPES

PARSE_MODES = ("PERMISSIVE", "DROPMALFORMED", "FAILFAST")

# One more raw field than the schema has, so a 13th field is visible.
_RAW_FIELDS = [f"f{i}" for i in range(len(FLOW_COLUMNS) + 1)]
_RAW_SCHEMA = ", ".join(f"{name} string" for name in _RAW_FIELDS)

_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def latest_landings(files: DataFrame) -> DataFrame:
    """Per file_name, the landing with the latest landed_at (ties: larger file_id).

    A re-delivered file has identical lines, so its newest landing stands for it.
    """
    newest = files.groupBy("file_name").agg(
        F.max_by("file_id", F.struct("landed_at", "file_id")).alias("file_id")
    )
    return files.join(newest, ["file_name", "file_id"], "left_semi")


def landing_order(files: DataFrame) -> DataFrame:
    """Adds landing_number: 1 for the earliest landing of a file_name, by landed_at then file_id."""
    w = Window.partitionBy("file_name").orderBy("landed_at", "file_id")
    return files.withColumn("landing_number", F.row_number().over(w))


def first_landings(files: DataFrame) -> DataFrame:
    """Per file_name, its first landing (re-deliveries carry the same lines)."""
    first = files.groupBy("file_name").agg(
        F.min_by("file_id", F.struct("landed_at", "file_id")).alias("file_id")
    )
    return files.join(first, ["file_name", "file_id"], "left_semi")


def landed_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Data lines of the given landings, without header and blank lines.

    Returns the file columns, line_no and ``line`` with a trailing carriage
    return removed.  The join on file_id is an equi-join; Spark broadcasts
    the file list only when its measured size is under the broadcast limit.
    """
    return without_line_end(lines.where(F.col("line_no") > 1)).join(files, "file_id")


def without_line_end(lines: DataFrame) -> DataFrame:
    """``lines`` without trailing carriage returns and without blank lines."""
    return lines.withColumn("line", F.regexp_replace("line", "\r$", "")).where(F.col("line") != "")


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside quoted fields not counting.

    Only a quote at the start of a field opens a quoted field.
    """
    unquoted = F.regexp_replace(line, r'(^|,)\s*"[^"]*"', "$1")
    return F.size(F.split(unquoted, ",", -1))


def _typed_field(raw: Column, type_name: str) -> Column:
    """The number in ``raw`` when it is plain digits within range, else NULL."""
    return F.when(raw.rlike(_INTEGER_TEXT), raw.try_cast(type_name))


def _numbers_invalid(raw: Column) -> Column:
    """True when some non-empty numeric field is not a valid value of its type."""
    test = None
    for name, type_name in NUMERIC_FIELD_TYPES.items():
        value = raw.getField(_RAW_FIELDS[FLOW_COLUMNS.index(name)])
        bad = value.isNotNull() & _typed_field(value, type_name).isNull()
        test = bad if test is None else (test | bad)
    return test


def split_flow_lines(data_lines: DataFrame) -> DataFrame:
    """Parse data lines into the twelve schema columns plus line diagnostics.

    Keeps every input column and adds the twelve typed fields (timestamp
    as text), ``n_fields`` (quote-aware field count) and three boolean
    flags: ``bad_field_count`` (not 12 fields), ``bad_number`` (a non-empty
    numeric field that is not a valid value) and ``bad_timestamp`` (a
    non-empty timestamp that does not parse).
    """
    raw = F.col("_raw")
    typed = []
    for field, raw_name in zip(FLOW_SCHEMA.fields, _RAW_FIELDS):
        value = raw.getField(raw_name)
        if field.name in NUMERIC_FIELD_TYPES:
            value = _typed_field(value, NUMERIC_FIELD_TYPES[field.name])
        typed.append(value.cast(field.dataType).alias(field.name))
    n_fields = field_count(F.col("line"))
    return (
        data_lines.withColumn("_raw", F.from_csv(F.col("line"), _RAW_SCHEMA))
        .select(
            *data_lines.columns,
            *typed,
            n_fields.alias("n_fields"),
            (n_fields != len(FLOW_COLUMNS)).alias("bad_field_count"),
            _numbers_invalid(raw).alias("bad_number"),
        )
        .withColumn(
            "bad_timestamp",
            F.col("timestamp").isNotNull() & parse_flow_time(F.col("timestamp")).isNull(),
        )
    )


def parse_flow_lines(
    data_lines: DataFrame, mode: str = "PERMISSIVE", keep: tuple[str, ...] = ()
) -> DataFrame:
    """The twelve schema columns (timestamp as text) of each data line.

    ``data_lines`` carries a ``line`` column, as ``landed_lines`` returns;
    the columns named in ``keep`` (such as file_id) follow the twelve.
    """
    mode = mode.upper()
    if mode not in PARSE_MODES:
        raise ValueError(f"unknown read mode {mode!r}; use one of {PARSE_MODES}")
    rows = split_flow_lines(data_lines)
    malformed = F.col("bad_field_count") | F.col("bad_number")
    if mode == "DROPMALFORMED":
        rows = rows.where(~malformed)
    elif mode == "FAILFAST":
        failure = F.raise_error(F.concat(F.lit("malformed CSV line: "), F.col("line")))
        rows = rows.where(F.when(malformed, failure).isNull())
    return rows.select(*FLOW_COLUMNS, *keep)
