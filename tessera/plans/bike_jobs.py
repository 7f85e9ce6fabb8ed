"""Jobs over bike stations and trips: loading, format copies, scaling and k-means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import clustering as K
from tessera.operators.ordering import top_k, with_previous, with_row_number
from tessera.session import new_work_dir
from tessera.sources.bikes import FLAT_TRIP_SCHEMA, flatten_trips
from tessera.sources.bikes import load_stations as parse_stations
from tessera.sources.bikes import load_trips as parse_trips
from tessera.sources.bikes import TRIP_COLUMNS, station_rejects, trip_candidates, trip_time
from tessera.storage import data_files, materialize, read_pairs, read_table, write_pairs

COORDS = ["latitude", "longitude"]
SCALED = ["lat_scaled", "lon_scaled"]


def stations(spark: SparkSession, base: str) -> DataFrame:
    """Loaded stations: seven fields, strict numbers, month-first online date; repeated lines kept."""
    return parse_stations(read_table(spark, base, "station_lines"))


def trips(spark: SparkSession, base: str) -> DataFrame:
    """Loaded trips: twelve fields, strict ints, positional month-first date-times."""
    return parse_trips(read_table(spark, base, "trip_lines"))


def load_stations(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Stations, with the rejected non-header lines and their reasons written beside them."""
    out = out or new_work_dir(spark, "stations")
    station_rejects(read_table(spark, base, "station_lines")).write.mode("errorifexists").parquet(f"{out}/rejects")
    return stations(spark, base)


def load_trips(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Trips, with the rejected non-header lines and their reasons written beside them.

    The lines are read and parsed once: one write, partitioned by outcome,
    holds the loaded trips (``status=ok``) and the non-header rejects with
    their reasons; both are then partition-pruned reads of it.
    """
    out = out or new_work_dir(spark, "trips")
    candidates = trip_candidates(read_table(spark, base, "trip_lines"))
    status = F.coalesce(F.col("reason"), F.lit("ok"))
    (candidates.filter(status != "header")
     .select(*TRIP_COLUMNS, F.when(status != "ok", F.col("line")).alias("line"), status.alias("status"))
     .write.mode("errorifexists").partitionBy("status").parquet(f"{out}/lines"))
    stored = spark.read.parquet(f"{out}/lines")
    (stored.filter(F.col("status") != "ok")
     .select("file_name", "line_no", "line", F.col("status").alias("reason"))
     .write.mode("errorifexists").parquet(f"{out}/rejects"))
    return stored.filter(F.col("status") == "ok").select(*TRIP_COLUMNS)


def station_coordinates(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """``lat,long`` text of every station to five decimals, ranked as text and written as CSV."""
    out = out or new_work_dir(spark, "station-coordinates")
    ranked = materialize(with_row_number(K.coordinates_text(stations(spark, base)), [F.col("coords")]),
                         f"{out}/table")
    ranked.orderBy("rank").select("coords").write.mode("errorifexists").text(f"{out}/csv")
    return ranked.select("rank", "coords").orderBy("rank")


def column_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean, minimum, maximum and range of the station coordinates, one row per coordinate."""
    return K.column_stats(stations(spark, base), COORDS)


def _scaled(spark, base):
    return K.scale_features(stations(spark, base), COORDS, SCALED)


def scale_features(spark: SparkSession, base: str) -> DataFrame:
    """Station coordinates centred on their mean and divided by their range (0 for a zero range)."""
    return _scaled(spark, base).select("line_no", "id", *SCALED)


def check_centres(spark: SparkSession, base: str, k: int = 10) -> list[tuple[float, float]]:
    """Scaled coordinates of the ``k`` loaded stations with the smallest line numbers."""
    rows = _scaled(spark, base).orderBy("line_no").limit(k).select(*SCALED).collect()
    return [(r[0], r[1]) for r in rows]


def kmeans_cost(spark: SparkSession, base: str, centres: list[tuple[float, float]] | None = None) -> DataFrame:
    """Sum of squared distances from the scaled stations to the nearest of the given scaled centres."""
    centres = centres or check_centres(spark, base)
    return K.kmeans_cost(_scaled(spark, base), *SCALED, centres)


def unscale_centroids(spark: SparkSession, base: str, centres: list[tuple[float, float]] | None = None) -> DataFrame:
    """Scaled centres mapped back to latitude and longitude, with five-decimal text."""
    centres = centres or check_centres(spark, base)
    return K.unscale_centroids(spark, centres, K.stats_row(stations(spark, base), COORDS), COORDS)


def cluster_plot_table(spark: SparkSession, base: str, centres: list[tuple[float, float]] | None = None,
                       out: str | None = None) -> DataFrame:
    """Stations and unscaled centres in one long table, also written as CSV with a header."""
    out = out or new_work_dir(spark, "cluster-plot")
    table = K.cluster_plot_table(stations(spark, base), unscale_centroids(spark, base, centres))
    table = materialize(table, f"{out}/table")
    table.write.mode("errorifexists").option("header", "true").csv(f"{out}/csv")
    return table


def kmeans_stations(spark: SparkSession, base: str, k: int = 10, max_iter: int = 100, seed: int = 7,
                    out: str | None = None) -> DataFrame:
    """Scale station coordinates, fit ``k`` clusters, and report cost and unscaled centroids.

    Clusters are numbered by scaled latitude, then longitude; the centroid
    lines and the plot table are written under the output folder.
    """
    out = out or new_work_dir(spark, "kmeans")
    scaled = _scaled(spark, base).select(*COORDS, *SCALED).persist()
    try:
        centres = K.kmeans_fit(scaled, *SCALED, k=k, max_iter=max_iter, seed=seed)
        cost = K.kmeans_cost(scaled, *SCALED, centres)
        cents = K.unscale_centroids(spark, centres, K.stats_row(scaled, COORDS), COORDS)
        result = materialize(cents.crossJoin(cost).select("cluster", "latitude", "longitude", "cost", "text"),
                             f"{out}/table")
        result.orderBy("cluster").select("text").coalesce(1).write.mode("errorifexists").text(f"{out}/centroids")
        plot = K.cluster_plot_table(scaled, result)
        plot.write.mode("errorifexists").option("header", "true").csv(f"{out}/plot")
    finally:
        scaled.unpersist()
    return result.select("cluster", "latitude", "longitude", "cost").orderBy("cluster")


def trips_per_station(spark: SparkSession, base: str) -> DataFrame:
    """Trips and riding time per start station, with the name and capacity of its first station row."""
    per = trips(spark, base).groupBy(F.col("fromStationId").alias("station_id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("tripDuration").cast("long").alias("total_duration"))
    first = stations(spark, base).groupBy(F.col("id").alias("station_id")).agg(
        F.min_by(F.struct("name", "capacity"), F.col("line_no")).alias("s"))
    return (per.join(first, "station_id", "left")
            .select("station_id", F.col("s.name").alias("name"), F.col("s.capacity").alias("capacity"),
                    "n", "total_duration"))


def busiest_station_pairs(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` (start, end) station pairs with the most trips, with both station names.

    Trips are counted per pair (partial aggregation absorbs a hot start
    station) before the top ``k`` are taken; only those ``k`` rows meet the
    station names, each id named by its first station row. Ties go to the
    smaller start id, then the smaller end id.
    """
    per = trips(spark, base).groupBy(F.col("fromStationId").alias("from_id"), F.col("toStationId").alias("to_id")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("tripDuration").cast("double").alias("avg_duration"))
    best = top_k(per, k, [F.col("n").desc(), F.col("from_id").asc(), F.col("to_id").asc()])
    names = stations(spark, base).groupBy("id").agg(F.min_by("name", "line_no").alias("name"))
    return (best.join(names.select(F.col("id").alias("from_id"), F.col("name").alias("from_name")), "from_id", "left")
            .join(names.select(F.col("id").alias("to_id"), F.col("name").alias("to_name")), "to_id", "left")
            .select("rank", "from_id", "from_name", "to_id", "to_name", "n", "avg_duration").orderBy("rank"))


# ---------------------------------------------------------------- formats

FORMATS = ("text", "csv", "tsv", "parquet", "orc", "sequence")

# Delimited formats mark NULL as \N so that an empty string and a NULL stay different after a copy.
# A value that looks like the marker gets one more N, as does one that looks like that.
_EXACT = {"nullValue": "\\N", "lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_DELIMITED = {"csv": {"header": "true", **_EXACT}, "tsv": {"header": "true", "sep": "\t", **_EXACT},
              "text": {"sep": "|", **_EXACT}}


def _strings(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(c)).alias(c) if kind == "string" else F.col(c) for c, kind in df.dtypes])


def write_format(df: DataFrame, path: str, fmt: str) -> None:
    """Write ``df`` in one of ``FORMATS``.

    Text is pipe-delimited, quoting only where a value needs it. Sequence files
    hold each row as JSON under its first column.
    """
    if fmt in _DELIMITED:
        marked = _strings(df, lambda c: F.regexp_replace(c, r"^(\\N+)\z", "$1N"))
        marked.write.mode("errorifexists").options(**_DELIMITED[fmt]).csv(path)
    elif fmt in ("parquet", "orc"):
        df.write.mode("errorifexists").format(fmt).save(path)
    elif fmt == "sequence":
        write_pairs(df.select(F.col(df.columns[0]).cast("string").alias("key"), F.to_json(F.struct("*")).alias("row")),
                    "key", "row", path)
    else:
        raise ValueError(f"unknown format {fmt}")


def read_format(spark: SparkSession, path: str, fmt: str, schema: str) -> DataFrame:
    """Read a folder written by :func:`write_format` under a declared schema."""
    if fmt in _DELIMITED:
        read = spark.read.schema(schema).options(**_DELIMITED[fmt]).csv(path)
        return _strings(read, lambda c: F.regexp_replace(c, r"^(\\N+)N\z", "$1"))
    if fmt == "sequence":
        return read_pairs(spark, path).select(F.from_json("value", schema).alias("row")).select("row.*")
    return spark.read.schema(schema).format(fmt).load(path)


def convert_format(spark: SparkSession, base: str, steps=(("parquet", "orc"), ("orc", "csv")),
                   out: str | None = None) -> DataFrame:
    """Copy the flattened trips through a chain of formats; each copy reads its source under the schema."""
    out = out or new_work_dir(spark, "convert")
    first_fmt = steps[0][0]
    src = f"{out}/0-{first_fmt}"
    write_format(flatten_trips(trips(spark, base)), src, first_fmt)
    for i, (src_fmt, dst_fmt) in enumerate(steps, 1):
        dst = f"{out}/{i}-{dst_fmt}"
        write_format(read_format(spark, src, src_fmt, FLAT_TRIP_SCHEMA), dst, dst_fmt)
        src = dst
    back = read_format(spark, src, steps[-1][1], FLAT_TRIP_SCHEMA)
    return back.select("tripId", "bikeId", "tripDuration", "fromStationId", "toStationId", "userType",
                       "start_year", "start_month", "start_day")


def resize_dataset(spark: SparkSession, base: str, n_files: int = 3, out: str | None = None) -> DataFrame:
    """Rewrite the trips as exactly ``n_files`` data files (round-robin, so none is empty)."""
    out = out or new_work_dir(spark, "resize")
    flatten_trips(trips(spark, base)).repartition(n_files).write.mode("errorifexists").parquet(out)
    written = len(data_files(spark, out))
    if written > n_files:
        raise RuntimeError(f"expected at most {n_files} files, wrote {written}")
    return spark.read.parquet(out).select("file_name", "line_no", "tripId", "tripDuration")


def _timed_trips(spark: SparkSession, base: str) -> DataFrame:
    """Trips with a real start and stop time, one row per trip id: the first by file and line."""
    fields = {"trip_id": "tripId", "bike_id": "bikeId", "from_id": "fromStationId", "to_id": "toStationId"}
    timed = (trips(spark, base)
             .select("file_name", "line_no", *[F.col(c).alias(n) for n, c in fields.items()],
                     trip_time("startTime").alias("begun"), trip_time("stopTime").alias("ended"))
             .filter(F.col("begun").isNotNull() & F.col("ended").isNotNull()))
    first = timed.groupBy("trip_id").agg(F.min(F.struct(*[c for c in timed.columns if c != "trip_id"])).alias("t"))
    return first.select("trip_id", "t.*")


def bike_moves(spark: SparkSession, base: str) -> DataFrame:
    """Bikes that start a trip at another station than the one where their trip before ended.

    Trips without a real start or stop time are left out, and a trip stored
    repeatedly counts once.
    """
    linked = with_previous(_timed_trips(spark, base), ["bike_id", "begun", "trip_id"],
                           ["bike_id", "to_id", "ended"], "before")
    return (linked.filter((F.col("before.bike_id") == F.col("bike_id")) & (F.col("before.to_id") != F.col("from_id")))
            .select("trip_id", "bike_id", F.col("before.to_id").alias("from_station_id"),
                    F.col("from_id").alias("to_station_id"), F.col("before.ended").alias("left_at"),
                    F.col("begun").alias("found_at")))


def dock_needs(spark: SparkSession, base: str) -> DataFrame:
    """How far each station's stock of bikes swings within a day, and whether its docks are too few for that.

    The balance starts each day at 0, falls with every bike taken and rises with
    every bike brought. Trips without a real start or stop time are left out, and
    a trip stored repeatedly counts once.

    Changes are summed per second first, so the running balance of a station and
    day has at most 86,400 rows to sort, however many trips there are.
    """
    change = lambda station, at, taken, brought: F.struct(
        F.col(station).alias("station_id"), F.col(at).alias("at"), F.lit(taken).alias("taken"), F.lit(brought).alias("brought"))
    seconds = (_timed_trips(spark, base)
               .select(F.inline(F.array(change("from_id", "begun", 1, 0), change("to_id", "ended", 0, 1))))
               .groupBy("station_id", F.to_date("at").alias("day"), "at")
               .agg(F.sum("taken").alias("taken"), F.sum("brought").alias("brought")))
    so_far = Window.partitionBy("station_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    days = (seconds.withColumn("balance", F.sum(F.col("brought") - F.col("taken")).over(so_far))
            .groupBy("station_id", "day")
            .agg(F.sum("taken").alias("taken"), F.sum("brought").alias("brought"),
                 F.least(F.min("balance"), F.lit(0)).alias("lowest"), F.greatest(F.max("balance"), F.lit(0)).alias("highest")))
    docks = stations(spark, base).groupBy(F.col("id").alias("station_id")).agg(
        F.min_by("capacity", "line_no").alias("capacity"))
    return days.join(docks, "station_id", "left").select(
        "station_id", "day", "taken", "brought", "lowest", "highest", "capacity",
        (F.col("highest") - F.col("lowest") > F.col("capacity")).alias("short"))
