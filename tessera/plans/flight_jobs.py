"""Jobs over flight lines and the airport, carrier and plane dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import flights as FL
from tessera.operators.graph import page_rank
from tessera.operators.jsondata import rows_to_json as render_json
from tessera.operators.lateness import departures, score_lateness, train_lateness
from tessera.operators.sampling import sample_with_replacement
from tessera.session import new_work_dir
from tessera.sources import dimensions as D
from tessera.sources.flights import FLIGHT_COLUMNS, classify_flight_lines, flight_columns
from tessera.sources.flights import flight_rejects as reject_lines
from tessera.sources.flights import load_flights as parse_flights
from tessera.storage import materialize, read_table


def flights(spark: SparkSession, base: str) -> DataFrame:
    """Typed flights from the raw flight lines (headers skipped, broken lines rejected, bad numbers -1)."""
    return parse_flights(read_table(spark, base, "flight_lines"))


def airports(spark: SparkSession, base: str) -> DataFrame:
    """Airports from the quoted airport lines."""
    return D.load_airports(read_table(spark, base, "airport_lines"))


def carriers(spark: SparkSession, base: str) -> DataFrame:
    """Carriers from the quoted carrier lines."""
    return D.load_carriers(read_table(spark, base, "carrier_lines"))


def planes(spark: SparkSession, base: str) -> DataFrame:
    """Planes from the ragged plane lines (nine fields or a tail number alone)."""
    return D.load_planes(read_table(spark, base, "plane_lines"))


def load_flights(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Parse flight lines into typed records, written as Parquet with the rejects beside them.

    The input is read and classified once: one write, partitioned by line
    status, holds the typed flights (``status=ok``), the quarantined rejects
    (``short``, ``empty_last``) and the headers; the flights and the rejects
    are then partition-pruned reads of it. Accepted + rejected + header lines
    equal the input lines.
    """
    out = out or new_work_dir(spark, "flights")
    classified = classify_flight_lines(read_table(spark, base, "flight_lines"))
    is_ok = F.col("status") == "ok"
    typed = [F.when(is_ok, c) if i >= 2 else c for i, c in enumerate(flight_columns())]
    typed = [c.alias(n) for c, n in zip(typed, FLIGHT_COLUMNS)]
    (classified.select(*typed, F.when(~is_ok, F.col("line")).alias("line"), "status")
     .write.mode("errorifexists").partitionBy("status").parquet(f"{out}/lines"))
    stored = spark.read.parquet(f"{out}/lines")
    counts = stored.groupBy().pivot("status", ["ok", "short", "empty_last", "header"]).count().na.fill(0)
    (counts.select(F.col("ok").alias("accepted"), (F.col("short") + F.col("empty_last")).alias("rejected"),
                   F.col("header").alias("headers"),
                   (F.col("ok") + F.col("short") + F.col("empty_last") + F.col("header")).alias("input_lines"))
     .write.mode("errorifexists").json(f"{out}/counts"))
    return stored.filter(F.col("status") == "ok").select(*FLIGHT_COLUMNS)


def stored_flight_rejects(spark: SparkSession, out: str) -> DataFrame:
    """The quarantined rejects of a :func:`load_flights` run."""
    stored = spark.read.parquet(f"{out}/lines")
    return (stored.filter(F.col("status").isin("short", "empty_last"))
            .select("file_name", "line_no", "line", F.col("status").alias("reason")))


def flight_rejects(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Non-header flight lines the loader drops, with the reason, from the quarantine beside the loaded table."""
    out = out or new_work_dir(spark, "flights")
    load_flights(spark, base, out)
    return stored_flight_rejects(spark, out)


def canceled_flights(spark: SparkSession, base: str) -> DataFrame:
    """Flights with canceled greater than 0 (the -1 of an unreadable field is not a cancellation)."""
    return FL.canceled_flights(flights(spark, base))


def flight_totals(spark: SparkSession, base: str) -> DataFrame:
    """Number of flights and number of canceled flights."""
    return FL.flight_totals(flights(spark, base))


def cancellations_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Canceled flights per calendar month, years merged."""
    return FL.cancellations_by_month(flights(spark, base))


def flights_in_month(spark: SparkSession, base: str, month: int = 1) -> DataFrame:
    """Flights in one calendar month of any year."""
    return FL.flights_in_month(flights(spark, base), month)


def route_counts(spark: SparkSession, base: str) -> DataFrame:
    """Flights per directed route, delivered in route order."""
    return FL.route_counts(flights(spark, base)).orderBy("origin", "dest")


def busiest_routes(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k routes with most flights, ranked."""
    return FL.busiest_routes(flights(spark, base), k)


def flights_chronological(spark: SparkSession, base: str) -> DataFrame:
    """Every flight numbered by date, the four clock times, then file and line."""
    return FL.flights_chronological(flights(spark, base))


def flights_by_airport(spark: SparkSession, base: str, sort=(("origin", "asc"), ("dest", "desc"))) -> DataFrame:
    """Every flight numbered in the given column order, then file and line."""
    return FL.flights_by_airport(flights(spark, base), list(sort))


def label_flight_dates(spark: SparkSession, base: str) -> DataFrame:
    """Each flight's readable date label with its weekday name."""
    return FL.label_flight_dates(flights(spark, base))


def monthly_delay_shares(spark: SparkSession, base: str) -> DataFrame:
    """Delay-cause shares of scheduled minutes per year and month over all flights."""
    return FL.monthly_delay_shares(flights(spark, base))


def flights_with_origin(spark: SparkSession, base: str, month: int = 1) -> DataFrame:
    """One month's flights with the origin airport's name, numbered chronologically."""
    return FL.flights_with_origin(flights(spark, base), airports(spark, base), month)


def flights_with_endpoints(spark: SparkSession, base: str) -> DataFrame:
    """Flights with the names of both airports."""
    return FL.flights_with_endpoints(flights(spark, base), airports(spark, base))


def flights_enriched(spark: SparkSession, base: str, month: int = 1, out: str | None = None) -> DataFrame:
    """Star join of one month's flights; writes the rows and a count report.

    The report holds the month's flight count, the count after the origin
    join, and whether they differ. The raw flights are scanned once: the
    month's flights, projected to the join columns, are stored first, and
    both the star join and the report read them.
    """
    out = out or new_work_dir(spark, "flights-enriched")
    ap = airports(spark, base)
    month_rows = materialize(FL.flights_in_month(flights(spark, base), month)
                             .select("file_name", "line_no", "origin", "dest", "tailNum"), f"{out}/month")
    enriched = materialize(FL.flights_enriched(month_rows, ap, planes(spark, base), None), f"{out}/table")
    audit = FL.join_audit(month_rows, ap)
    (audit.select(F.col("left_rows").alias("month_flights"), F.col("joined_rows").alias("after_origin_join"),
                  (~F.col("matches")).alias("differ"))
     .write.mode("errorifexists").json(f"{out}/report"))
    return enriched


def flights_with_planes(spark: SparkSession, base: str, limit: int = 100) -> DataFrame:
    """The first flight-plane matches by file, line and plane line."""
    return FL.flights_with_planes(flights(spark, base), planes(spark, base), limit)


def routes_named(spark: SparkSession, base: str) -> DataFrame:
    """Route counts with both airports named."""
    return FL.routes_named(flights(spark, base), airports(spark, base))


def sql_over_views(spark: SparkSession, base: str) -> DataFrame:
    """Register flights, airports, planes and carriers as views and answer the named-routes SQL."""
    return FL.sql_over_views(spark, flights(spark, base), airports(spark, base), planes(spark, base),
                             carriers(spark, base))


def join_audit(spark: SparkSession, base: str) -> DataFrame:
    """Whether joining flights to airports on origin changes the row count."""
    return FL.join_audit(flights(spark, base), airports(spark, base))


def departures_to_prefix(spark: SparkSession, base: str, prefix: str = "S") -> DataFrame:
    """Origin-joined flights to destinations whose code starts with a prefix."""
    return FL.departures_to_prefix(flights(spark, base), airports(spark, base), prefix)


def carrier_delays(spark: SparkSession, base: str) -> DataFrame:
    """Flights, cancellations and mean readable arrival delay per carrier, with its description."""
    raw = parse_flights(read_table(spark, base, "flight_lines"), default=None)
    return FL.carrier_delays(raw, carriers(spark, base))


def sample_airports(spark: SparkSession, base: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly n airport rows drawn uniformly with replacement, repeatable for a seed."""
    drawn = sample_with_replacement(spark, airports(spark, base), [F.col("line_no")], n, seed)
    return drawn.select("draw", "line_no", "iata", "airport")


def load_airports(spark: SparkSession, base: str) -> DataFrame:
    """Airports from the quoted airport lines."""
    return airports(spark, base)


def load_carriers(spark: SparkSession, base: str) -> DataFrame:
    """Carriers from the quoted carrier lines."""
    return carriers(spark, base)


def load_planes(spark: SparkSession, base: str) -> DataFrame:
    """Planes from the ragged plane lines."""
    return planes(spark, base)


def airports_in_state(spark: SparkSession, base: str, state: str = "CA") -> DataFrame:
    """Airports in one state, compared exactly."""
    return airports(spark, base).filter(F.col("state") == state)


def airports_outside(spark: SparkSession, base: str, country: str = "USA") -> DataFrame:
    """Airports outside one country, compared exactly."""
    return airports(spark, base).filter(F.col("country") != country)


def carriers_with_prefix(spark: SparkSession, base: str, prefix: str = "U") -> DataFrame:
    """Carriers whose code starts with a prefix, under renamed columns."""
    c = carriers(spark, base)
    return c.filter(F.col("code").startswith(prefix)).select(
        "line_no", F.col("code").alias("carrier_code"), F.col("description").alias("carrier_name"))


def rows_to_json(spark: SparkSession, base: str) -> DataFrame:
    """One JSON object string per carrier row."""
    return render_json(carriers(spark, base), "line_no", ["code", "description"])


def carriers_json_roundtrip(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write carriers as JSON lines, then read them back inferring the schema."""
    out = out or new_work_dir(spark, "carriers-json")
    carriers(spark, base).select("line_no", "code", "description").write.mode("errorifexists").json(out)
    return spark.read.json(out).select("code", "description", "line_no")


def airport_pagerank(spark: SparkSession, base: str) -> DataFrame:
    """Airports by their importance in the network of routes, each weighted by its flights."""
    routes = FL.route_counts(flights(spark, base)).select(F.col("origin").alias("src"), F.col("dest").alias("dst"), "n")
    names = airports(spark, base).groupBy(F.col("iata").alias("node")).agg(F.min_by("airport", "line_no").alias("airport"))
    return (page_rank(routes.checkpoint()).join(names, "node", "left")
            .select(F.col("node").alias("code"), "airport", "score"))


def missed_connections(spark: SparkSession, base: str) -> DataFrame:
    """For every late flight, the number of onward flights that its passengers miss at the destination."""
    return FL.missed_connections(flights(spark, base))


def late_arrival_risk(spark: SparkSession, base: str, last_year: int = 2008, out: str | None = None) -> DataFrame:
    """Learn from the flights up to ``last_year`` how likely later ones are to arrive 15 or more minutes late.

    The model is stored as ``model`` under ``out`` for flights to come. Canceled
    and diverted flights are left out.
    """
    out = out or new_work_dir(spark, "lateness")
    known = departures(flights(spark, base))
    model = train_lateness(known.filter(F.col("year") <= last_year), f"{out}/model")
    return score_lateness(model, known.filter(F.col("year") > last_year)).select("file_name", "line_no", "risk", "late")
