"""JSON rendering and nested-path projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.edits import accept_repeated_keys, corrupt_flag, typed_value
from tessera.sources.records import parse_once


def rows_to_json(df: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """``(key, json)``: one JSON object per row holding ``fields``."""
    return df.select(key, F.to_json(F.struct(*fields)).alias("json"))


def select_json_paths(events: DataFrame) -> DataFrame:
    """Nested numbers out of good edit payloads; a value of another type, or inside one, gives NULL."""
    accept_repeated_keys(events.sparkSession)
    number = lambda path: typed_value(F.col("parsed"), path, "BIGINT", "long")
    record = [corrupt_flag().alias("corrupt"), F.from_json("payload", "title string")["title"].alias("title"),
              F.try_parse_json("payload").alias("parsed")]
    return (parse_once(events, ["event_offset"], record).filter(~F.col("corrupt"))
            .select("event_offset", "title", number("$.length.new").alias("length_new"),
                    number("$.revision.new.id").alias("revision_new_id"), number("$.revision.old").alias("revision_old")))
