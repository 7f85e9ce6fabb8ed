"""Stream jobs: flight ingest, delay totals and shares, top routes, trending pages,
per-batch mail index, point parsing and online k-means.

Each job takes a streaming DataFrame of raw rows (from
:func:`tessera.streaming.runtime.watch_folder` or any other source), an
output folder and a checkpoint folder, runs the query, and returns a batch
DataFrame over what it wrote.

Rows are parsed in the stream's own plan, which is built once: building a
parser's hundreds of column expressions anew takes a good part of a
micro-batch. The stream selects what the handler needs, since Spark computes
every column that it hands over.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.clustering import nearest_centre
from tessera.operators.flights import share_columns, total_columns
from tessera.sources.bikes import load_trips, trip_time
from tessera.sources.edits import normalize_edits
from tessera.sources.flights import FLIGHT_COLUMNS, classify_flight_lines, flight_columns, load_flights
from tessera.sources.mail import crawl
from tessera.sources.points import POINT_COLUMNS, parse_points, point_candidates
from tessera.functions.text import index_tokens
from tessera.storage import materialize, path_exists, subfolders
from tessera.streaming.runtime import batch_path, read_batches, run, write_batch
from tessera.streaming.windows import incremental_top_k_writer, read_ranked


def _dealt(lines: DataFrame) -> DataFrame:
    """Lines dealt to all cores; a landed file is often one row group, which a single task would parse alone."""
    return lines.repartition(lines.sparkSession.sparkContext.defaultParallelism, "line_no")


def ingest_flights(lines: DataFrame, table: str, quarantine: str, checkpoint: str, **run_args) -> DataFrame:
    """Append typed flights to ``table`` and rejected lines to ``quarantine``, one folder per batch.

    Each batch is classified once and cached for its two writes.
    """
    columns = flight_columns()

    def handle(classified: DataFrame, batch_id: int) -> None:
        classified.persist()
        try:
            write_batch(classified.filter(F.col("status") == "ok").select(*columns), table, batch_id)
            write_batch(classified.filter(F.col("status").isin("short", "empty_last"))
                        .select("file_name", "line_no", "line", F.col("status").alias("reason")),
                        quarantine, batch_id)
        finally:
            classified.unpersist()

    run(classify_flight_lines(_dealt(lines)), handle, checkpoint, **run_args)
    return read_batches(lines.sparkSession, table).select(*FLIGHT_COLUMNS)


def flights_with_planes_stream(lines: DataFrame, planes: DataFrame, out: str, checkpoint: str, buckets: int,
                               **run_args) -> DataFrame:
    """Join each landed batch of flights to planes, which are partitioned by tail number only once.

    The planes are written once, in ``buckets`` hash buckets; a restarted job
    finds them there and goes on at the next file. The table's scan reports that
    partitioning, so only a batch's flights are shuffled, never the planes.
    Planes have tail numbers that start with N; flights with others (empty and
    ``0`` are the most frequent) are dropped before the shuffle.
    """
    spark = lines.sparkSession
    folder, name = f"{out}/planes-{buckets}", f"planes_by_tail_{uuid.uuid4().hex[:8]}"
    if path_exists(spark, f"{folder}/_SUCCESS"):
        spark.sql(f"CREATE TABLE {name} (tailNum STRING, kind STRING, year INT) USING parquet "
                  f"CLUSTERED BY (tailNum) INTO {buckets} BUCKETS LOCATION '{folder}'")
    else:
        (planes.select("tailNum", "kind", "year").repartition(buckets, "tailNum").write.mode("overwrite")
         .bucketBy(buckets, "tailNum").option("path", folder).saveAsTable(name))

    flights = load_flights(lines).filter(F.col("tailNum").startswith("N")).select("file_name", "line_no", "tailNum")
    joined = flights.join(spark.table(name).hint("shuffle_hash"), "tailNum")
    try:
        run(joined, lambda batch, batch_id: write_batch(batch, f"{out}/joined", batch_id), checkpoint, **run_args)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")  # the files stay
    return read_batches(spark, f"{out}/joined").select("file_name", "line_no", "tailNum", "kind", "year")


def _monthly_delays(lines: DataFrame) -> DataFrame:
    """Month, scheduled minutes and delay causes of each flight."""
    return load_flights(_dealt(lines)).select(
        "date.year", "date.month", F.struct("times.crsElapsedTime").alias("times"),
        "carrierDelay", "weatherDelay", "nasDelay", "lateAircraftDelay")


_TOTAL_COLUMNS = ["batch_id", "year", "month", "elapsed", "carrier", "weather", "nas", "late_aircraft"]


def delay_totals_stream(lines: DataFrame, out: str, checkpoint: str, **run_args) -> DataFrame:
    """Per micro-batch and (year, month): scheduled minutes and the four delay-cause sums."""
    sums = total_columns()

    def handle(flights: DataFrame, batch_id: int) -> None:
        write_batch(flights.groupBy("year", "month").agg(*sums), out, batch_id)

    run(_monthly_delays(lines), handle, checkpoint, **run_args)
    return read_batches(lines.sparkSession, out).select(*_TOTAL_COLUMNS, "delayed_flights")


def delay_shares_stream(lines: DataFrame, out: str, checkpoint: str, **run_args) -> DataFrame:
    """Per micro-batch and (year, month) with a delayed flight: each cause as a share of scheduled minutes."""
    sums, shares = total_columns(), share_columns()

    def handle(flights: DataFrame, batch_id: int) -> None:
        totals = flights.groupBy("year", "month").agg(*sums)
        write_batch(totals.filter("delayed_flights > 0").select("year", "month", *shares), out, batch_id)

    run(_monthly_delays(lines), handle, checkpoint, **run_args)
    return read_batches(lines.sparkSession, out).select(
        "batch_id", "year", "month", "carrier_pct", "weather_pct", "nas_pct", "late_aircraft_pct")


def _stored(ranked: DataFrame, out: str) -> DataFrame:
    """Every window's result, kept in a table of its own per run."""
    return materialize(ranked, f"{out}/ranked-{uuid.uuid4().hex[:12]}")


def top_routes_stream(lines: DataFrame, out: str, checkpoint: str, length: str = "25 seconds",
                      slide: str = "5 seconds", k: int = 20, **run_args) -> DataFrame:
    """Busiest routes per sliding window of arrival time (``received_at``)."""
    flights = load_flights(lines, keep=("received_at",))
    writer = incremental_top_k_writer(out, "received_at", ["origin", "dest"], length, slide, k)
    run(flights, writer, checkpoint, **run_args)
    return _stored(read_ranked(lines.sparkSession, out, ["origin", "dest"]), out)


def trending_pages_stream(events: DataFrame, out: str, checkpoint: str, length: str = "120 seconds",
                          slide: str = "2 seconds", k: int = 20, **run_args) -> DataFrame:
    """Most edited pages per sliding window of arrival time; corrupt payloads are skipped."""
    edits = normalize_edits(events, keep=("received_at",))
    writer = incremental_top_k_writer(out, "received_at", ["pageUrl"], length, slide, k)
    run(edits, writer, checkpoint, **run_args)
    return _stored(read_ranked(events.sparkSession, out, ["pageUrl"]), out)


def breaking_pages_stream(events: DataFrame, out: str, checkpoint: str, minutes: int = 10, surge: int = 5,
                          **run_args) -> DataFrame:
    """Pages edited far more often in an interval of arrival time than in all intervals before it.

    Each micro-batch stores its edits per interval and page under its batch id,
    so late rows count and replayed batches don't count twice. :func:`surges`
    judges the sums.
    """
    width = 60 * minutes

    def handle(batch: DataFrame, batch_id: int) -> None:
        interval = F.floor(F.unix_seconds(F.col("received_at").cast("timestamp")) / width).alias("interval")
        counted = batch.filter("received_at IS NOT NULL").groupBy(interval, "pageUrl").agg(F.count(F.lit(1)).alias("n"))
        write_batch(counted, out, batch_id)

    run(normalize_edits(events, keep=("received_at",)), handle, checkpoint, **run_args)
    found = surges(read_batches(events.sparkSession, out), "pageUrl", surge)
    return found.select(F.timestamp_seconds(F.col("interval") * width).alias("interval_start"), "pageUrl", "n", "baseline")


def surges(counts: DataFrame, key: str, surge: int) -> DataFrame:
    """``(interval, key, n, baseline)`` where ``n`` is at least ``surge`` times one more than the baseline.

    ``counts`` may hold several rows per interval and key. The baseline is the
    mean over all intervals since the first of any key, empty ones included.
    The comparison is made in whole numbers.
    """
    total = counts.groupBy("interval", key).agg(F.sum("n").cast("long").alias("n"))
    earlier = Window.partitionBy(key).orderBy("interval").rowsBetween(Window.unboundedPreceding, -1)
    passed = F.col("interval") - F.col("opening")
    return (total.withColumn("seen", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
            .crossJoin(F.broadcast(counts.agg(F.min("interval").alias("opening"))))
            .filter((passed > 0) & (F.col("n") * passed >= surge * (F.col("seen") + passed)))
            .select("interval", key, "n", (F.col("seen") / passed).alias("baseline")))


def parked_bikes_stream(lines: DataFrame, out: str, checkpoint: str, **run_args) -> DataFrame:
    """``(station_id, bikes, last_return)``: how many bikes stand at each station, by the last trip of every bike.

    The stream's state is each bike's last trip, so late and repeated trips change
    nothing, and it grows with the bikes, not with the trips. Every micro-batch
    writes the counts anew under its number; :func:`parked_bikes` reads the newest.
    """
    ended = load_trips(lines).withColumn("at", trip_time("stopTime")).filter(F.col("at").isNotNull())
    last = ended.groupBy("bikeId").agg(
        F.max(F.struct("at", "tripId", "file_name", "line_no", "toStationId")).alias("last"))

    def handle(bikes: DataFrame, batch_id: int) -> None:
        write_batch(bikes.groupBy(F.col("last.toStationId").alias("station_id")).agg(
            F.count(F.lit(1)).alias("bikes"), F.max("last.at").alias("last_return")), out, batch_id)

    run(last, handle, checkpoint, output_mode="complete", **run_args)
    return parked_bikes(lines.sparkSession, out)


def parked_bikes(spark: SparkSession, out: str) -> DataFrame:
    """The counts after the last whole micro-batch of :func:`parked_bikes_stream`; none before the first."""
    numbers = sorted((int(name.split("=")[1]) for name in subfolders(spark, out)), reverse=True)
    newest = next((n for n in numbers if path_exists(spark, f"{batch_path(out, n)}/_SUCCESS")), None)
    if newest is None:
        return spark.createDataFrame([], "station_id int, bikes bigint, last_return timestamp")
    return spark.read.parquet(batch_path(out, newest))


def lines_stream(lines: DataFrame, out: str, checkpoint: str, **run_args) -> DataFrame:
    """Lines of landed text files as they are, with the micro-batch that brought them."""
    run(lines.select("value"), lambda batch, batch_id: write_batch(batch, out, batch_id), checkpoint, **run_args)
    return read_batches(lines.sparkSession, out).select("batch_id", "value")


def mail_batch_id(doc_id) -> F.Column:
    """Leading digits of a mail file's base name, divided by 500 and rounded down."""
    digits = F.regexp_extract(doc_id, r"^([0-9]+)", 1)
    return F.floor(digits.try_cast("long") / 500).cast("long")


def mail_index_stream(files: DataFrame, out: str, checkpoint: str, **run_args) -> DataFrame:
    """Per-batch inverted index of crawled mail with case kept: ``(batch_id, word, doc_id, n)``.

    The batch of a document comes from its file name, so replays and
    regrouped micro-batches give the same rows.
    """
    def handle(toks: DataFrame, epoch: int) -> None:
        write_batch(toks.groupBy("batch", "word", "doc_id").agg(F.count(F.lit(1)).alias("n")), out, epoch)

    docs = crawl(files).withColumn("batch", mail_batch_id(F.col("doc_id")))
    toks = docs.select("batch", "doc_id", F.explode(index_tokens("text", lowercase=False)).alias("word"))
    run(toks, handle, checkpoint, **run_args)
    stored = read_batches(files.sparkSession, out)
    return (stored.groupBy(F.col("batch").alias("batch_id"), "word", "doc_id").agg(F.sum("n").alias("n"))
            .select("batch_id", "word", "doc_id", F.col("n").cast("long")))


def points_stream(lines: DataFrame, out: str, quarantine: str, checkpoint: str, **run_args) -> DataFrame:
    """Parsed points per batch, rejected lines with a reason beside them."""
    def handle(parsed: DataFrame, batch_id: int) -> None:
        parsed.persist()
        try:
            write_batch(parsed.filter(F.col("reason").isNull()).select(*POINT_COLUMNS), out, batch_id)
            write_batch(parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason"),
                        quarantine, batch_id)
        finally:
            parsed.unpersist()

    run(point_candidates(lines), handle, checkpoint, **run_args)
    return read_batches(lines.sparkSession, out).drop("batch_id")


def initial_centres(k: int = 10, weight: float = 10.0) -> list[tuple[int, float, float, float]]:
    """Start centres ``(10 i - 45, 0)`` with equal weights."""
    return [(i, 10.0 * i - 45.0, 0.0, weight) for i in range(k)]


_STATE = pa.schema([("cluster", pa.int32()), ("x", pa.float64()), ("y", pa.float64()), ("weight", pa.float64())])


def _load_state(spark: SparkSession, state: str, batch_id: int, start) -> list[tuple[int, float, float, float]]:
    if batch_id == 0:
        return list(start)
    rows = spark.read.parquet(f"{state}/batch_id={batch_id - 1}").orderBy("cluster").collect()
    return [(r["cluster"], r["x"], r["y"], r["weight"]) for r in rows]


def revive_dying(clusters: list[tuple[int, float, float, float]], share: float = 1e-8,
                 shift: float = 0.01) -> list[tuple[int, float, float, float]]:
    """Split the heaviest cluster in two as long as another weighs under ``share`` of it.

    Both halves stay near the old centre, ``shift`` to either side; equal
    weights count by number.
    """
    found = {c: (x, y, w) for c, x, y, w in clusters}
    weight = lambda c: found[c][2]
    while True:
        heavy, light = min(found, key=lambda c: (-weight(c), c)), min(found, key=lambda c: (weight(c), c))
        if not weight(light) < share * weight(heavy):
            return [(c, *found[c]) for c in sorted(found)]
        (x, y, w), half = found[heavy], (weight(heavy) + weight(light)) / 2
        found[light], found[heavy] = (x - shift, y - shift, half), (x + shift, y + shift, half)


def kmeans_stream(points: DataFrame, state: str, checkpoint: str, start=None, decay: float = 1.0,
                  half_life: float | None = None, **run_args) -> DataFrame:
    """Online k-means: after each batch, ``w' = f w + m`` and ``c' = (f w c + s) / w'``.

    Old weights fade by ``f``: ``decay`` per batch, and by half after every
    ``half_life`` points. With fading, a cluster without points dies out in
    time and is revived by :func:`revive_dying`. The k-row state after batch
    ``b`` is stored under ``b`` and computed from the state after ``b - 1``, so
    a replayed batch is not counted twice. Only the k centres pass through the
    driver; points are assigned and summed by the executors.
    """
    start = start or initial_centres()
    spark = points.sparkSession
    known = {}  # the state after the last batch of this run

    def handle(batch: DataFrame, batch_id: int) -> None:
        current = known.get(batch_id - 1) or _load_state(spark, state, batch_id, start)
        near = nearest_centre(F.col("x"), F.col("y"), [(x, y) for _, x, y, _ in current])
        sums = {r["cluster"]: r for r in batch.groupBy(near["id"].alias("cluster")).agg(
            F.count(F.lit(1)).alias("m"), F.sum("x").alias("sx"), F.sum("y").alias("sy")).collect()}
        fade = decay * (0.5 ** (sum(s["m"] for s in sums.values()) / half_life) if half_life else 1.0)
        updated = []
        for cluster, x, y, w in current:
            old = fade * w
            if s := sums.get(cluster):
                x, y = (old * x + s["sx"]) / (old + s["m"]), (old * y + s["sy"]) / (old + s["m"])
                old += s["m"]
            updated.append((cluster, float(x), float(y), float(old)))
        if fade < 1:
            updated = revive_dying(updated)
        table = pa.Table.from_pylist([dict(zip(_STATE.names, row)) for row in updated], schema=_STATE)
        write_batch(spark.createDataFrame(table).coalesce(1), state, batch_id)
        known.clear()
        known[batch_id] = updated

    run(parse_points(points).filter(~F.col("test")).select("x", "y"), handle, checkpoint, **run_args)
    stored = read_batches(spark, state)
    last = stored.agg(F.max("batch_id")).first()[0]
    return stored.filter(F.col("batch_id") == last).select("cluster", "x", "y", "weight")


def cluster_members_stream(points: DataFrame, centres: list[tuple[float, float]], out: str, checkpoint: str,
                           **run_args) -> DataFrame:
    """Label ids of the test points assigned to each centre, per batch, ascending with duplicates.

    Points are first counted per (cluster, label), so each list is built
    from at most one entry per label.
    """
    near = nearest_centre(F.col("x"), F.col("y"), centres)

    def handle(test: DataFrame, batch_id: int) -> None:
        per_label = test.groupBy(near["id"].alias("cluster"), "label_id").agg(F.count(F.lit(1)).alias("c"))
        lists = per_label.groupBy("cluster").agg(F.array_sort(F.collect_list(F.struct("label_id", "c"))).alias("e"))
        labels = F.flatten(F.transform("e", lambda e: F.array_repeat(e["label_id"], e["c"].cast("int"))))
        write_batch(lists.select(F.col("cluster").cast("int"), labels.alias("label_ids")), out, batch_id)

    run(parse_points(points).filter(F.col("test")).select("label_id", "x", "y"), handle, checkpoint, **run_args)
    return read_batches(points.sparkSession, out).select("batch_id", "cluster", "label_ids")
