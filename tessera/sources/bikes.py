"""Bike stations and trips from raw CSV lines, with rejects and reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.parse import month_first_date, month_first_datetime, strict_double, strict_int
from tessera.sources.records import parse_once

STATION_COLUMNS = ["line_no", "id", "name", "latitude", "longitude", "capacity", "landmark", "onlineDate"]
TRIP_COLUMNS = ["file_name", "line_no", "tripId", "startTime", "stopTime", "bikeId", "tripDuration",
                "fromStationId", "fromStationName", "toStationId", "toStationName", "userType", "gender",
                "birthday"]


def _station_candidates(lines: DataFrame) -> DataFrame:
    f = F.split(F.col("line"), ",", -1)

    def g(i):
        return F.get(F.col("__f"), i)

    parsed = parse_once(lines.withColumn("__f", f), ["line_no", "line"], [
        F.size("__f").alias("__n"),
        strict_int(g(0)).alias("id"), g(1).alias("name"),
        strict_double(g(2)).alias("latitude"), strict_double(g(3)).alias("longitude"),
        strict_int(g(4)).alias("capacity"), strict_int(g(5)).alias("landmark"),
        month_first_date(g(6)).alias("onlineDate")])
    reason = (F.when(F.col("line").startswith("id"), F.lit("header"))
              .when(F.col("__n") != 7, F.lit("field_count"))
              .when(F.col("id").isNull() | F.col("capacity").isNull() | F.col("landmark").isNull(),
                    F.lit("bad_int"))
              .when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("bad_double"))
              .when(F.col("onlineDate").isNull(), F.lit("bad_date")))
    return parsed.withColumn("reason", reason)


def load_stations(lines: DataFrame) -> DataFrame:
    """Stations: exactly seven fields, strict numbers, month-first online date."""
    return _station_candidates(lines).filter(F.col("reason").isNull()).select(*STATION_COLUMNS)


def station_rejects(lines: DataFrame) -> DataFrame:
    """Non-header station lines that do not load, with the reason."""
    c = _station_candidates(lines)
    return c.filter(F.col("reason").isNotNull() & (F.col("reason") != "header")).select("line_no", "line", "reason")


def trip_candidates(lines: DataFrame) -> DataFrame:
    """Every trip line parsed once, with ``reason`` NULL for loadable lines (else header, short, bad_int, bad_datetime)."""
    f = F.split(F.col("line"), ",", 12)

    def g(i):
        return F.get(F.col("__f"), i)

    parsed = parse_once(lines.withColumn("__f", f), ["file_name", "line_no", "line"], [
        F.size("__f").alias("__n"),
        strict_int(g(0)).alias("tripId"),
        month_first_datetime(g(1)).alias("startTime"), month_first_datetime(g(2)).alias("stopTime"),
        strict_int(g(3)).alias("bikeId"), strict_int(g(4)).alias("tripDuration"),
        strict_int(g(5)).alias("fromStationId"), g(6).alias("fromStationName"),
        strict_int(g(7)).alias("toStationId"), g(8).alias("toStationName"),
        g(9).alias("userType"), g(10).alias("gender"), g(11).alias("birthday")])
    ints = ["tripId", "bikeId", "tripDuration", "fromStationId", "toStationId"]
    bad_int = F.lit(False)
    for name in ints:
        bad_int = bad_int | F.col(name).isNull()
    reason = (F.when(F.col("line").startswith("trip"), F.lit("header"))
              .when(F.col("__n") < 12, F.lit("short"))
              .when(bad_int, F.lit("bad_int"))
              .when(F.col("startTime").isNull() | F.col("stopTime").isNull(), F.lit("bad_datetime")))
    return parsed.withColumn("reason", reason)


def load_trips(lines: DataFrame) -> DataFrame:
    """Trips: up to 12 fields (the 12th keeps any rest), strict ints, positional date-times."""
    return trip_candidates(lines).filter(F.col("reason").isNull()).select(*TRIP_COLUMNS)


def trip_time(parts: str) -> Column:
    """The date and time in column ``parts`` of a trip, or NULL if there is no such day or time of day."""
    ymd = [F.col(f"{parts}.ymd.{p}") for p in ("year", "month", "day")]
    hms = [F.col(f"{parts}.hms.{p}") for p in ("hour", "minute", "second")]
    return F.when(hms[2] < 60, F.try_make_timestamp(*ymd, *hms))


def trip_rejects(lines: DataFrame) -> DataFrame:
    """Non-header trip lines that do not load, with the reason."""
    c = trip_candidates(lines)
    return (c.filter(F.col("reason").isNotNull() & (F.col("reason") != "header"))
            .select("file_name", "line_no", "line", "reason"))


def flatten_trips(trips: DataFrame) -> DataFrame:
    """Trips with each nested date-time as six int columns (for flat formats such as CSV)."""
    def parts(prefix, col):
        return [F.col(f"{col}.ymd.year").alias(f"{prefix}_year"), F.col(f"{col}.ymd.month").alias(f"{prefix}_month"),
                F.col(f"{col}.ymd.day").alias(f"{prefix}_day"), F.col(f"{col}.hms.hour").alias(f"{prefix}_hour"),
                F.col(f"{col}.hms.minute").alias(f"{prefix}_minute"),
                F.col(f"{col}.hms.second").alias(f"{prefix}_second")]
    return trips.select("file_name", "line_no", "tripId", *parts("start", "startTime"), *parts("stop", "stopTime"),
                        "bikeId", "tripDuration", "fromStationId", "fromStationName", "toStationId",
                        "toStationName", "userType", "gender", "birthday")


FLAT_TRIP_SCHEMA = (
    "file_name string, line_no int, tripId int, "
    + ", ".join(f"{p}_{q} int" for p in ("start", "stop") for q in ("year", "month", "day", "hour", "minute", "second"))
    + ", bikeId int, tripDuration int, fromStationId int, fromStationName string, toStationId int, "
      "toStationName string, userType string, gender string, birthday string"
)
