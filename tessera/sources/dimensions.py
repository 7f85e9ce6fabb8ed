"""Airport, carrier and plane dimensions from raw CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.parse import csv_field_count, strict_float, strict_int
from tessera.sources.records import parse_once

_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}

AIRPORT_FIELDS = ["iata", "airport", "city", "state", "country", "lat", "long"]
CARRIER_FIELDS = ["code", "description"]
PLANE_FIELDS = ["tailNum", "kind", "manufacturer", "issueDate", "model", "status", "aircraftType", "engineType",
                "year"]


def _csv(line: str, names: list[str]):
    schema = ", ".join(f"`{n}` string" for n in names)
    return F.from_csv(F.col(line), schema, _CSV_OPTIONS)


def load_airports(lines: DataFrame) -> DataFrame:
    """Airports from quoted CSV lines ``"iata","airport","city","state","country",lat,long``.

    Commas inside quotes belong to the field, a doubled quote is one quote,
    and unquoted fields such as ``NA`` are taken literally. A line is kept
    when it has exactly seven fields and numeric latitude and longitude.
    """
    parsed = lines.select("line_no", csv_field_count("line").alias("__n"),
                          _csv("line", AIRPORT_FIELDS).alias("__r"))

    def r(name):
        return F.coalesce(F.col(f"__r.{name}"), F.lit(""))

    out = parse_once(parsed, ["line_no"], [
        F.col("__n"),
        *[r(n).alias(n) for n in ["iata", "airport", "city", "state", "country"]],
        strict_float(F.col("__r.lat")).alias("latitude"),
        strict_float(F.col("__r.long")).alias("longitude"),
    ])
    keep = ((F.col("__n") == 7) & (F.col("iata") != "iata")
            & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return out.filter(keep).drop("__n")


def load_carriers(lines: DataFrame) -> DataFrame:
    """Carriers from ``"code","description"`` lines under an unquoted ``Code,...`` header."""
    parsed = parse_once(lines, ["line_no", "line"], [csv_field_count("line").alias("__n"),
                                                     _csv("line", CARRIER_FIELDS).alias("__r")])
    header = F.get(F.split(F.col("line"), ",", -1), 0) == "Code"
    return (parsed.filter((F.col("__n") == 2) & ~header)
            .select("line_no",
                    F.coalesce(F.col("__r.code"), F.lit("")).alias("code"),
                    F.coalesce(F.col("__r.description"), F.lit("")).alias("description")))


def load_planes(lines: DataFrame) -> DataFrame:
    """Planes from ragged lines: nine unquoted fields, or a tail number alone.

    The tail number must start with ``N``. A tail-only line gets empty strings
    and year 0; a year that is not an integer (``None``) reads as -1.
    """
    fields = F.split(F.col("line"), ",", -1)
    n = F.size("__f")

    def f(i):
        return F.get(F.col("__f"), i)

    full = n == 9
    cols = [F.when(full, f(i)).otherwise(F.lit("")).alias(name) for i, name in enumerate(PLANE_FIELDS[1:8], 1)]
    year = F.when(full, strict_int(f(8), -1)).otherwise(F.lit(0)).alias("year")
    return (lines.withColumn("__f", fields)
            .filter(((n == 9) | (n == 1)) & f(0).startswith("N"))
            .select("line_no", f(0).alias("tailNum"), *cols, year))
