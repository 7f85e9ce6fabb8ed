"""Jobs over the raw page-edit feed: corrupt-payload split, schema inference, projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.jsondata import select_json_paths as project_paths
from tessera.operators.sessions import sessions
from tessera.session import new_work_dir
from tessera.sources import edits as E
from tessera.storage import read_table


def _events(spark, base):
    return read_table(spark, base, "edit_events").select("event_offset", "received_at", "payload")


def split_corrupt_edits(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Flag corrupt payloads, write them to a quarantine folder, and write good/corrupt counts."""
    out = out or new_work_dir(spark, "edit-split")
    flagged = E.split_corrupt(_events(spark, base))
    flagged.write.mode("errorifexists").partitionBy("corrupt").parquet(f"{out}/flagged")
    stored = spark.read.parquet(f"{out}/flagged").withColumn("corrupt", F.col("corrupt").cast("boolean"))
    stored.filter("corrupt").select("event_offset", "payload").write.mode("errorifexists").json(f"{out}/quarantine")
    (stored.agg(F.count_if(~F.col("corrupt")).alias("good"), F.count_if("corrupt").alias("corrupt"))
     .write.mode("errorifexists").json(f"{out}/counts"))
    return stored.select("event_offset", "corrupt", "payload")


def expand_edit_json(spark: SparkSession, base: str) -> DataFrame:
    """Infer one schema over all good payloads and expand them into columns, keeping their offsets."""
    good = E.split_corrupt(_events(spark, base)).filter(~F.col("corrupt")).select("event_offset", "payload")
    return E.expand_payloads(good, E.payload_schema(good))


def select_json_paths(spark: SparkSession, base: str) -> DataFrame:
    """Nested numbers (length.new, revision.new.id, revision.old) and the title of good payloads."""
    return project_paths(_events(spark, base))


def normalize_edits(spark: SparkSession, base: str) -> DataFrame:
    """Compact edit records with a page URL, one per payload with string server URL and title."""
    return E.normalize_edits(_events(spark, base))


def hourly_edit_activity(spark: SparkSession, base: str) -> DataFrame:
    """Edits, distinct editors and distinct pages per wiki server and hour of the edit's own timestamp.

    Every delivery counts (a repeated delivery is a second edit row); corrupt
    payloads are skipped. The hour is the epoch timestamp truncated to the
    hour, in UTC.
    """
    edits = E.edit_records(_events(spark, base))
    hour = F.timestamp_seconds(F.floor(F.col("timestamp") / 3600) * 3600)
    return (edits.groupBy("server_url", hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("edits"), F.count_distinct("user").alias("editors"),
                 F.count_distinct(F.replace(F.col("title"), F.lit(" "), F.lit("_"))).alias("pages")))


def edit_sessions(spark: SparkSession, base: str, gap: int = 1800) -> DataFrame:
    """Working sessions of each editor: edits with no pause over ``gap`` seconds of the edits' own time.

    An edit delivered repeatedly (an identical payload) counts once.
    """
    events = _events(spark, base).withColumn("digest", F.sha2("payload", 256))
    edits = E.normalize_edits(events, ("digest",), named=True).dropDuplicates(["digest"])
    found = sessions(edits, "user", "timestamp", "pageUrl", gap, new_work_dir(spark, "edit-sessions"))
    return found.select("user", "started", "ended", F.col("events").alias("edits"), F.col("items").alias("pages"))
