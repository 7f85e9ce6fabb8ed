"""What the whole jobs write besides the DataFrame they return."""

from __future__ import annotations

import glob
import json
import os

import pytest

from tessera.plans import bike_jobs, edit_jobs, flight_jobs, text_jobs
from tessera.session import new_work_dir
from tests.conftest import data_dir


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def lines_of(folder: str) -> list[str]:
    out = []
    for name in sorted(glob.glob(os.path.join(local(folder), "part-*"))):
        with open(name, encoding="utf-8") as handle:
            out.extend(handle.read().splitlines())
    return out


def test_word_count_writes_pairs_and_refuses_existing_folder(spark):
    out = new_work_dir(spark, "wc")
    counts = {r["word"]: r["n"] for r in text_jobs.word_count(spark, data_dir("odd"), out=out).collect()}
    written = lines_of(f"{out}/text")
    assert sorted(written) == sorted(f"({w},{n})" for w, n in counts.items())
    with pytest.raises(Exception):
        text_jobs.word_count(spark, data_dir("odd"), out=out)


def test_index_lines_ascend_by_word(spark):
    out = new_work_dir(spark, "index")
    index = text_jobs.inverted_index(spark, data_dir("odd"), out=out)
    written = lines_of(f"{out}/text")
    words = [line[1:line.index(",")] for line in written]
    assert words == sorted(words) and len(words) == index.count()
    crawled = lines_of(f"{out}/crawl/text")
    assert all(line.startswith("(") and line.endswith(")") for line in crawled)


def test_flight_load_report_adds_up(spark):
    out = new_work_dir(spark, "flights")
    flights = flight_jobs.load_flights(spark, data_dir("odd"), out=out).count()
    report = [json.loads(line) for line in lines_of(f"{out}/counts")]
    assert len(report) == 1
    r = report[0]
    total = spark.read.parquet(os.path.join(data_dir("odd"), "flight_lines.parquet")).count()
    assert r["accepted"] == flights and r["accepted"] + r["rejected"] + r["headers"] == total == r["input_lines"]
    rejects = flight_jobs.stored_flight_rejects(spark, out)
    assert rejects.count() == r["rejected"] == flight_jobs.flight_rejects(spark, data_dir("odd")).count()


def test_quarantines_and_reports(spark):
    out = new_work_dir(spark, "edits")
    flagged = edit_jobs.split_corrupt_edits(spark, data_dir("odd"), out=out)
    counts = [json.loads(line) for line in lines_of(f"{out}/counts")][0]
    assert counts["corrupt"] == flagged.filter("corrupt").count() > 0
    assert counts["good"] + counts["corrupt"] == flagged.count()
    assert len(lines_of(f"{out}/quarantine")) == counts["corrupt"]
    out = new_work_dir(spark, "trips")
    bike_jobs.load_trips(spark, data_dir("odd"), out=out)
    reasons = {r["reason"] for r in spark.read.parquet(f"{out}/rejects").collect()}
    assert reasons and reasons <= {"short", "bad_int", "bad_datetime"}


def test_kmeans_writes_centroids_and_plot(spark):
    out = new_work_dir(spark, "kmeans")
    result = bike_jobs.kmeans_stations(spark, data_dir("odd"), out=out).collect()
    centroids = lines_of(f"{out}/centroids")
    assert len(centroids) == len(result) == 10
    assert all(len(part.split(".")[1]) == 5 for line in centroids for part in line.split(","))
    plot = lines_of(f"{out}/plot")
    assert plot[0] == "kind,latitude,longitude"
    out = new_work_dir(spark, "enriched")
    flight_jobs.flights_enriched(spark, data_dir("odd"), out=out)
    report = [json.loads(line) for line in lines_of(f"{out}/report")][0]
    assert report["differ"] == (report["month_flights"] != report["after_origin_join"])
