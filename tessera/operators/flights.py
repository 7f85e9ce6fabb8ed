"""Flight queries: filters, route counts, orderings, dimension joins and delay shares.

Dimension joins (airports, planes) are plain inner equi-joins: the planner
broadcasts the dimension when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise falls back to a
sort-merge join, where adaptive execution splits the skewed origin airport.
Aggregates run before joins wherever the result allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.format import padded_int, weekday_name
from tessera.operators.ordering import top_k, with_row_number

CHRONOLOGICAL = ["date.year", "date.month", "date.dayOfMonth", "times.depTime", "times.crsDepTime",
                 "times.arrTime", "times.crsArrTime"]


def flight_totals(flights: DataFrame) -> DataFrame:
    """``(total, canceled)``; the -1 of an unreadable field is not a cancellation."""
    return flights.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("canceled") > 0).alias("canceled"))


def canceled_flights(flights: DataFrame) -> DataFrame:
    """Flights with canceled greater than 0; -1 (unreadable) and 0 are not cancellations."""
    return flights.filter(F.col("canceled") > 0)


def cancellations_by_month(flights: DataFrame) -> DataFrame:
    """``(month, n)``: canceled flights per calendar month, years merged."""
    return (canceled_flights(flights).groupBy(F.col("date.month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n")))


def flights_in_month(flights: DataFrame, month: int = 1) -> DataFrame:
    """Flights whose date.month equals ``month``, in any year."""
    return flights.filter(F.col("date.month") == month)


def route_counts(flights: DataFrame) -> DataFrame:
    """``(origin, dest, n)`` per directed route, canceled flights included."""
    return flights.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("n"))


def busiest_routes(flights: DataFrame, k: int = 20) -> DataFrame:
    """``(rank, origin, dest, n)``: the ``k`` routes with most flights."""
    order = [F.col("n").desc(), F.col("origin").asc(), F.col("dest").asc()]
    return top_k(route_counts(flights), k, order).select("rank", "origin", "dest", "n")


def flights_chronological(flights: DataFrame) -> DataFrame:
    """Flights numbered by date and the four clock times (-1 sorts first), then file and line."""
    order = [F.col(c) for c in CHRONOLOGICAL] + [F.col("file_name"), F.col("line_no")]
    return with_row_number(flights.select("file_name", "line_no", "date", "times"), order).select(
        "file_name", "line_no", "rank", "date", "times")


def flights_by_airport(flights: DataFrame, sort: list[tuple[str, str]]) -> DataFrame:
    """Flights numbered in the given (column, 'asc' | 'desc') order, then file and line."""
    order = [F.col(c).desc() if d.lower().startswith("desc") else F.col(c).asc() for c, d in sort]
    order += [F.col("file_name").asc(), F.col("line_no").asc()]
    return with_row_number(flights.select("file_name", "line_no", "origin", "dest"), order).select(
        "file_name", "line_no", "rank", "origin", "dest")


def label_flight_dates(flights: DataFrame) -> DataFrame:
    """Add ``label``: ``YYYY-MM-DD (Weekday)`` with the weekday taken from dayOfWeek."""
    label = F.concat(padded_int(F.col("date.year"), 4), F.lit("-"), padded_int(F.col("date.month"), 2), F.lit("-"),
                     padded_int(F.col("date.dayOfMonth"), 2), F.lit(" ("), weekday_name(F.col("date.dayOfWeek")),
                     F.lit(")"))
    return flights.select("file_name", "line_no", label.alias("label"))


def _airport_names(airports: DataFrame, role: str) -> DataFrame:
    return airports.select(F.col("iata").alias(role), F.col("airport").alias(f"{role}_airport"))


def flights_with_origin(flights: DataFrame, airports: DataFrame, month: int = 1) -> DataFrame:
    """Flights of one month with the origin airport's name, numbered chronologically."""
    joined = flights_in_month(flights, month).join(_airport_names(airports, "origin"), "origin")
    order = [F.col(c) for c in CHRONOLOGICAL] + [F.col("file_name"), F.col("line_no"), F.col("origin_airport")]
    return with_row_number(joined.select("file_name", "line_no", "origin", "origin_airport", "date", "times"),
                           order).select("file_name", "line_no", "origin", "origin_airport", "rank")


def flights_with_endpoints(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights with both airports named; one dimension joined in two roles."""
    return (flights.select("file_name", "line_no", "origin", "dest")
            .join(_airport_names(airports, "origin"), "origin")
            .join(_airport_names(airports, "dest"), "dest")
            .select("file_name", "line_no", "origin", "origin_airport", "dest", "dest_airport"))


def flights_enriched(flights: DataFrame, airports: DataFrame, planes: DataFrame, month: int | None = 1) -> DataFrame:
    """Star join: one month's flights (all flights when ``month`` is None) with both airport names and the plane kind."""
    kinds = planes.select("tailNum", F.col("kind").alias("plane_kind"))
    chosen = flights if month is None else flights_in_month(flights, month)
    return (chosen.select("file_name", "line_no", "origin", "dest", "tailNum")
            .join(_airport_names(airports, "origin"), "origin")
            .join(_airport_names(airports, "dest"), "dest")
            .join(kinds, "tailNum")
            .select("file_name", "line_no", "origin_airport", "dest_airport", "plane_kind"))


def flights_with_planes(flights: DataFrame, planes: DataFrame, limit: int = 100) -> DataFrame:
    """The first ``limit`` flight-plane matches by file, line and plane line."""
    p = planes.select("tailNum", F.col("line_no").alias("plane_line_no"), "kind", "manufacturer", "model", "year")
    joined = flights.select("file_name", "line_no", "tailNum").join(p, "tailNum")
    order = [F.col("file_name"), F.col("line_no"), F.col("plane_line_no")]
    return top_k(joined, limit, order).select("rank", "file_name", "line_no", "tailNum", "plane_line_no", "kind",
                                              "manufacturer", "model", "year")


def routes_named(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Route counts with both ends named; counting happens before the joins."""
    return (route_counts(flights)
            .join(_airport_names(airports, "origin"), "origin")
            .join(_airport_names(airports, "dest"), "dest")
            .select("origin", "origin_airport", "dest", "dest_airport", "n"))


ROUTES_NAMED_SQL = """
SELECT r.origin, o.airport AS origin_airport, r.dest, d.airport AS dest_airport, r.n
FROM (SELECT origin, dest, count(*) AS n FROM flights GROUP BY origin, dest) r
JOIN airports o ON r.origin = o.iata
JOIN airports d ON r.dest = d.iata
"""


def sql_over_views(spark, flights: DataFrame, airports: DataFrame, planes: DataFrame | None = None,
                   carriers: DataFrame | None = None, query: str = ROUTES_NAMED_SQL) -> DataFrame:
    """Register the tables as temporary views and answer ``query`` in SQL."""
    flights.createOrReplaceTempView("flights")
    airports.createOrReplaceTempView("airports")
    if planes is not None:
        planes.createOrReplaceTempView("planes")
    if carriers is not None:
        carriers.createOrReplaceTempView("carriers")
    return spark.sql(query)


def _joined_count(left_keys: DataFrame, airports: DataFrame, key: str) -> DataFrame:
    """Rows of ``left ⋈ airports`` on ``key = iata`` counted from per-key counts, without building the join."""
    left = left_keys.groupBy(key).agg(F.count(F.lit(1)).alias("__l"))
    right = airports.groupBy(F.col("iata").alias(key)).agg(F.count(F.lit(1)).alias("__r"))
    return left.join(right, key).agg(F.coalesce(F.sum(F.col("__l") * F.col("__r")), F.lit(0)).alias("n"))


def join_audit(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """``(left_rows, joined_rows, matches)`` for the origin join, from one pass over the flights.

    Flights are counted per origin once; the left count is the sum of those
    counts and the joined count multiplies each by its number of airport rows.
    """
    per = flights.groupBy("origin").agg(F.count(F.lit(1)).alias("__l"))
    right = airports.groupBy(F.col("iata").alias("origin")).agg(F.count(F.lit(1)).alias("__r"))
    totals = per.join(right, "origin", "left").agg(
        F.coalesce(F.sum("__l"), F.lit(0)).cast("long").alias("left_rows"),
        F.coalesce(F.sum(F.col("__l") * F.coalesce(F.col("__r"), F.lit(0))), F.lit(0)).cast("long")
        .alias("joined_rows"))
    return totals.select("left_rows", "joined_rows", (F.col("left_rows") == F.col("joined_rows")).alias("matches"))


def departures_to_prefix(flights: DataFrame, airports: DataFrame, prefix: str = "S") -> DataFrame:
    """``(n)``: origin-joined flights whose destination code starts with ``prefix``."""
    to_prefix = flights.filter(F.col("dest").startswith(prefix)).select("origin")
    return _joined_count(to_prefix, airports, "origin").select(F.col("n").cast("long").alias("n"))


def total_columns() -> list[Column]:
    """Aggregates: scheduled minutes of all flights, and the four cause minutes and number of delayed flights.

    A flight is delayed when its carrier, weather, NAS or late-aircraft delay
    is positive; its sums then include any -1 in the other causes.
    Security delay is not a cause here. One conditional aggregate, no join.
    """
    causes = [("carrier", "carrierDelay"), ("weather", "weatherDelay"), ("nas", "nasDelay"),
              ("late_aircraft", "lateAircraftDelay")]
    delayed = (F.col("carrierDelay") > 0) | (F.col("weatherDelay") > 0) | (F.col("nasDelay") > 0) | (
        F.col("lateAircraftDelay") > 0)
    sums = [F.coalesce(F.sum(F.when(delayed, F.col(src))), F.lit(0)).cast("long").alias(name) for name, src in causes]
    return [F.sum("times.crsElapsedTime").cast("long").alias("elapsed"), *sums, F.count_if(delayed).alias("delayed_flights")]


def delay_totals(flights: DataFrame, keys: list) -> DataFrame:
    """The delay sums of :func:`total_columns` per key."""
    return flights.groupBy(*keys).agg(*total_columns())


def share_columns() -> list[Column]:
    """Each cause of :func:`total_columns` as 100 * minutes / scheduled minutes; NULL when scheduled minutes are 0."""
    return [F.try_divide(F.col(c) * F.lit(100.0), F.col("elapsed").cast("double")).cast("double").alias(f"{c}_pct")
            for c in ("carrier", "weather", "nas", "late_aircraft")]


def delay_shares(totals: DataFrame, keys: list) -> DataFrame:
    """The shares of :func:`share_columns`; keys without a delayed flight are left out."""
    return totals.filter(F.col("delayed_flights") > 0).select(*keys, *share_columns())


def monthly_delay_shares(flights: DataFrame) -> DataFrame:
    """Delay-cause shares of scheduled minutes per (year, month) over all given flights."""
    keys = [F.col("date.year").alias("year"), F.col("date.month").alias("month")]
    return delay_shares(delay_totals(flights, keys), ["year", "month"])


def carrier_delays(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Per flying carrier: flights, cancellations and mean arrival delay, with the carrier's name.

    ``flights`` must be loaded without sentinels (unreadable numbers NULL), so
    the mean covers readable arrival delays only. A code listed twice in the
    carrier table takes the description of its first line. The carrier
    table is reduced to one row per code before the join, so the join never
    multiplies flights.
    """
    per = flights.groupBy(F.col("uniqueCarrier").alias("carrier")).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("canceled") > 0).alias("canceled"),
        F.avg("times.arrDelay").cast("double").alias("avg_arr_delay"))
    names = carriers.groupBy(F.col("code").alias("carrier")).agg(
        F.min_by("description", "line_no").alias("description"))
    return per.join(names, "carrier", "left").select("carrier", "description", "flights", "canceled",
                                                     "avg_arr_delay")


def _minutes(clock: str) -> Column:
    """Minutes since midnight of a clock time written as hhmm, or NULL if it is none."""
    time = F.col(f"times.{clock}")
    return F.when(time.between(0, 2359) & (time % 100 < 60), F.floor(time / 100) * 60 + time % 100)


def _earlier_counts(events: DataFrame, moments: DataFrame) -> DataFrame:
    """``moments`` with ``before``: how many ``events`` at the same place are earlier than each of them.

    Both have ``place`` and ``minute``; rows without either are left out. All rows
    of a place's day meet once and are counted in order of time. Each day starts
    from the total of the days before it, so no window sorts more than the rows
    of a day or the days of a place.
    """
    rows = (events.select("place", "minute", F.lit(1).alias("n")).unionByName(moments.withColumn("n", F.lit(0)), allowMissingColumns=True)
            .dropna(subset=["place", "minute"]).withColumn("day", F.floor(F.col("minute") / 1440)))
    earlier = lambda *keys, by: F.sum("n").over(Window.partitionBy(*keys).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1))
    days_before = (rows.groupBy("place", "day").agg(F.sum("n").alias("n"))
                   .select("place", "day", earlier("place", by=["day"]).alias("n")).filter(F.col("n") > 0))
    # Without a minute, the total of earlier days sorts first; moments (n = 0) sort before the events of their minute.
    return (rows.unionByName(days_before, allowMissingColumns=True)
            .withColumn("before", F.coalesce(earlier("place", "day", by=["minute", "n"]), F.lit(0)))
            .filter(F.col("n") == 0).select(*moments.columns, "before"))


def missed_connections(flights: DataFrame, change_minutes: int = 30) -> DataFrame:
    """``(file_name, line_no, dest, arr_delay, missed)``: the onward flights that each late flight's passengers miss.

    These are the other flights from its destination that leave late enough to
    be reached from a punctual arrival, but too early for the real one. Canceled
    flights and those without a real date or scheduled departure don't count.
    Flights are never joined to flights: what leaves within a span of time is the
    difference of the running counts at its end and at its start. Only ids go
    through the counting. Flights are used repeatedly and parsed once, as a checkpoint.
    """
    date = F.try_make_timestamp("date.year", "date.month", "date.dayOfMonth", F.lit(0), F.lit(0), F.lit(0)).cast("date")
    planned, due = _minutes("crsDepTime"), _minutes("crsArrTime")
    flown = (flights.filter(~(F.col("canceled") > 0) & (F.col("date.year") > 0))
             .select("file_name", "line_no", "origin", "dest", F.col("times.arrDelay").alias("arr_delay"), "diverted",
                     (F.unix_date(date) * F.lit(1440).cast("long")).alias("midnight"), planned.alias("planned"), due.alias("due"),
                     F.col("times.depDelay").cast("long").alias("dep_delay"))
             .filter(F.col("midnight").isNotNull() & F.col("planned").isNotNull())
             .withColumn("leaves", F.col("midnight") + F.col("planned") + F.col("dep_delay"))
             .withColumn("id", F.monotonically_increasing_id()).checkpoint())  # a repeated line is a flight of its own
    reachable = F.col("midnight") + F.col("due") + F.when(F.col("due") < F.col("planned"), 1440).otherwise(0) + change_minutes
    itself = (F.col("origin") == F.col("dest")) & (F.col("leaves") >= F.col("start")) & (F.col("leaves") < F.col("end"))
    late = (flown.filter((F.col("arr_delay") > 0) & ~(F.col("diverted") > 0) & F.col("due").isNotNull())
            .withColumn("start", reachable).withColumn("end", F.col("start") + F.col("arr_delay"))
            .withColumn("itself", itself.cast("int")))
    spans = late.select("id", F.col("dest").alias("place"), F.explode(F.array("start", "end")).alias("minute"))
    counts = _earlier_counts(flown.select(F.col("origin").alias("place"), F.col("leaves").alias("minute")), spans)
    # The two counts of a flight meet in order of id, which the join needs anyway; no task holds a table of ids.
    between = counts.select("id", (F.lead("before").over(Window.partitionBy("id").orderBy("before")) - F.col("before")).alias("between")).dropna()
    return (late.select("id", "file_name", "line_no", "dest", "arr_delay", "itself").join(between, "id")
            .select("file_name", "line_no", "dest", "arr_delay", (F.col("between") - F.col("itself")).alias("missed")))
