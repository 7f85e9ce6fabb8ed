"""Two-dimensional points: ``[x,y]`` training lines and ``(LABEL,[x,y])`` test lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.records import parse_once

# Region labels, in order; a label's id is its 0-based position in this list.
REGION_LABELS = ("AK AL AR AS AZ CA CO CQ CT DC DE FL GA GU HI IA ID IL IN KS KY LA MA MD ME MI MN MO MS MT "
                 "NA NC ND NE NH NJ NM NV NY OH OK OR PA PR RI SC SD TN TX UT VA VI VT WA WI WV WY").split()

_NUM = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
TRAIN_PATTERN = rf"^\[({_NUM}),({_NUM})\]\z"
TEST_PATTERN = rf"^\(([^,()\[\]]*),\[({_NUM}),({_NUM})\]\)\z"

POINT_COLUMNS = ["file_name", "line_no", "test", "label_id", "x", "y"]


def point_candidates(lines: DataFrame) -> DataFrame:
    """Every point line parsed once, with ``reason`` NULL for kept lines (else malformed, unknown_label)."""
    labels = F.array(*[F.lit(x) for x in REGION_LABELS])
    line = F.col("line")
    test = F.col("file_name").contains("/test/")
    train_ok = line.rlike(TRAIN_PATTERN)
    test_ok = line.rlike(TEST_PATTERN)
    label = F.regexp_extract(line, TEST_PATTERN, 1)
    label_pos = F.array_position(labels, label)
    x = F.when(test, F.regexp_extract(line, TEST_PATTERN, 2)).otherwise(F.regexp_extract(line, TRAIN_PATTERN, 1))
    y = F.when(test, F.regexp_extract(line, TEST_PATTERN, 3)).otherwise(F.regexp_extract(line, TRAIN_PATTERN, 2))
    reason = (F.when(test & ~test_ok, F.lit("malformed"))
              .when(test & (label_pos == 0), F.lit("unknown_label"))
              .when(~test & ~train_ok, F.lit("malformed")))
    return parse_once(lines, ["file_name", "line_no", "line"], [
        test.alias("test"),
        F.when(test, (label_pos - 1).cast("int")).alias("label_id"),
        x.try_cast("double").alias("x"), y.try_cast("double").alias("y"), reason.alias("reason")])


def parse_points(lines: DataFrame) -> DataFrame:
    """Kept points: training lines under ``/training/``, labelled ones under ``/test/``."""
    return point_candidates(lines).filter(F.col("reason").isNull()).select(*POINT_COLUMNS)


def point_rejects(lines: DataFrame) -> DataFrame:
    """Malformed lines and unknown labels, with the reason."""
    return point_candidates(lines).filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
