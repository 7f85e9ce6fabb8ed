"""Flight records from lines of landed flight CSV files.

A line is a header when its first comma field is exactly ``Year``. Other lines
split at every comma with empty fields kept; fewer than 29 fields (``short``)
or an empty 29th field (``empty_last``) rejects the line, and fields after the
29th are ignored. Numbers that are not optionally signed decimal integers
within int range read as -1 without rejecting the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.parse import strict_int
from tessera.sources.records import parse_once

MISSING = -1

DATE_FIELDS = ["year", "month", "dayOfMonth", "dayOfWeek"]
TIME_FIELDS = ["depTime", "crsDepTime", "arrTime", "crsArrTime", "actualElapsedTime", "crsElapsedTime",
               "airTime", "arrDelay", "depDelay", "taxiIn", "taxiOut"]
DELAY_FIELDS = ["carrierDelay", "weatherDelay", "nasDelay", "securityDelay", "lateAircraftDelay"]

# 0-based raw positions of the 29 fields of a flight line.
_DATE_POS = [0, 1, 2, 3]
_TIME_POS = [4, 5, 6, 7, 11, 12, 13, 14, 15, 19, 20]
_DELAY_POS = [24, 25, 26, 27, 28]
N_FIELDS = 29

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

FLIGHT_COLUMNS = ["file_name", "line_no", "date", "times", "uniqueCarrier", "flightNum", "tailNum", "origin",
                  "dest", "distance", "canceled", "cancellationCode", "diverted", *DELAY_FIELDS]

_FIELDS = "__fields"


def classify_flight_lines(lines: DataFrame) -> DataFrame:
    """Add the split fields and a ``status``: header, short, empty_last or ok.

    Each line is split once; the status filter that follows reads the split
    fields instead of splitting the line again.
    """
    fields = F.split(F.col("line"), ",", -1)
    status = (F.when(F.get(F.col(_FIELDS), 0) == "Year", F.lit("header"))
              .when(F.size(_FIELDS) < N_FIELDS, F.lit("short"))
              .when(F.get(F.col(_FIELDS), N_FIELDS - 1) == "", F.lit("empty_last"))
              .otherwise(F.lit("ok")))
    split = parse_once(lines, lines.columns, [fields.alias(_FIELDS)])
    return split.withColumn("status", status)


def _num(pos: int, default: int | None):
    return strict_int(F.get(F.col(_FIELDS), pos), default)


def _text(pos: int):
    return F.get(F.col(_FIELDS), pos)


def flight_columns(default: int | None = MISSING) -> list:
    """The typed flight columns, read from the split fields of accepted lines."""
    date = F.struct(*[_num(p, default).alias(n) for p, n in zip(_DATE_POS, DATE_FIELDS)])
    times = F.struct(*[_num(p, default).alias(n) for p, n in zip(_TIME_POS, TIME_FIELDS)])
    return [
        F.col("file_name"), F.col("line_no"),
        date.alias("date"), times.alias("times"),
        _text(8).alias("uniqueCarrier"), _num(9, default).alias("flightNum"), _text(10).alias("tailNum"),
        _text(16).alias("origin"), _text(17).alias("dest"), _num(18, default).alias("distance"),
        _num(21, default).alias("canceled"), _text(22).alias("cancellationCode"),
        _num(23, default).alias("diverted"),
        *[_num(p, default).alias(n) for p, n in zip(_DELAY_POS, DELAY_FIELDS)],
    ]


def load_flights(lines: DataFrame, default: int | None = MISSING, keep: tuple = ()) -> DataFrame:
    """Typed, nested flight records, one per accepted line (repeats kept).

    ``lines`` has ``file_name``, ``line_no`` and ``line``; ``keep`` names
    extra input columns to carry along (such as ``received_at``).
    """
    classified = classify_flight_lines(lines).filter(F.col("status") == "ok")
    return classified.select(*flight_columns(default), *[F.col(c) for c in keep])


def flight_rejects(lines: DataFrame) -> DataFrame:
    """The non-header lines the loader drops, with the reason ``short`` or ``empty_last``."""
    classified = classify_flight_lines(lines)
    return (classified.filter(F.col("status").isin("short", "empty_last"))
            .select("file_name", "line_no", "line", F.col("status").alias("reason")))


def split_flight_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(flights, rejects, headers) of one input; together they hold every line once."""
    classified = classify_flight_lines(lines)
    flights = classified.filter(F.col("status") == "ok").select(*flight_columns())
    rejects = (classified.filter(F.col("status").isin("short", "empty_last"))
               .select("file_name", "line_no", "line", F.col("status").alias("reason")))
    headers = classified.filter(F.col("status") == "header").select("file_name", "line_no", "line")
    return flights, rejects, headers
