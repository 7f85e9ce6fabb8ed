"""Queries without a fixed answer, checked by their laws on the real tables."""

from __future__ import annotations

from collections import Counter

import pytest


from tessera.plans import bike_jobs, edit_jobs, flight_jobs
from tessera.plans.bike_jobs import COORDS, SCALED, stations
from tessera.operators.clustering import scale_features
from tests.conftest import data_dir, duck_for


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_kmeans_laws(spark, folder):
    base = data_dir(folder)
    result = bike_jobs.kmeans_stations(spark, base, k=10, seed=3).orderBy("cluster").collect()
    again = bike_jobs.kmeans_stations(spark, base, k=10, seed=3).orderBy("cluster").collect()
    assert [r["cluster"] for r in result] == list(range(10))
    assert [(r["latitude"], r["longitude"]) for r in result] == [(r["latitude"], r["longitude"]) for r in again]
    pts = scale_features(stations(spark, base), COORDS, SCALED).select(*COORDS, *SCALED).collect()
    lat = [p["latitude"] for p in pts]
    lon = [p["longitude"] for p in pts]
    la, ls = sum(lat) / len(lat), max(lat) - min(lat)
    oa, os_ = sum(lon) / len(lon), max(lon) - min(lon)
    centres = [((r["latitude"] - la) / ls, (r["longitude"] - oa) / os_) for r in result]
    assert centres == sorted(centres)
    members = {i: [] for i in range(10)}
    cost = 0.0
    for p in pts:
        d = [((p["lat_scaled"] - cx) ** 2 + (p["lon_scaled"] - cy) ** 2, i) for i, (cx, cy) in enumerate(centres)]
        d2, i = min(d)
        members[i].append(p)
        cost += d2
    for i, (cx, cy) in enumerate(centres):
        ms = members[i]
        assert ms, "every centre has points"
        assert abs(sum(m["lat_scaled"] for m in ms) / len(ms) - cx) < 1e-4
        assert abs(sum(m["lon_scaled"] for m in ms) / len(ms) - cy) < 1e-4
    assert result[0]["cost"] == pytest.approx(cost, rel=1e-6)


def test_sample_airports_laws(spark):
    base = data_dir("sf0.01")
    one = flight_jobs.sample_airports(spark, base, n=1000, seed=11).collect()
    two = flight_jobs.sample_airports(spark, base, n=1000, seed=11).collect()
    other = flight_jobs.sample_airports(spark, base, n=1000, seed=12).collect()
    assert sorted(r["draw"] for r in one) == list(range(1, 1001))
    assert sorted(map(tuple, one)) == sorted(map(tuple, two))
    assert sorted(map(tuple, one)) != sorted(map(tuple, other))
    airports = {r["line_no"]: (r["iata"], r["airport"]) for r in flight_jobs.airports(spark, base).collect()}
    assert all(airports[r["line_no"]] == (r["iata"], r["airport"]) for r in one)
    picks = Counter(r["line_no"] for r in one)
    assert max(picks.values()) < 10 and len(picks) > 600


def test_expand_edit_json_against_duckdb(spark):
    base = data_dir("odd")
    got = {r["event_offset"]: r for r in edit_jobs.expand_edit_json(spark, base).collect()}
    con = duck_for(base)
    rows = con.execute("""
        SELECT event_offset, json_extract_string(payload, '$.id'), json_extract(payload, '$.timestamp')::BIGINT,
               json_extract_string(payload, '$.minor'), json_extract_string(payload, '$.namespace'),
               json_extract(payload, '$.bot')::BOOLEAN, json_extract_string(payload, '$.title')
        FROM edit_events WHERE json_valid(payload) AND payload <> ''""").fetchall()
    assert len(got) == len(rows)
    for off, id_, ts, minor, ns, bot, title in rows:
        r = got[off]
        assert (r["id"], r["timestamp"], r["minor"], r["namespace"], r["bot"], r["title"]) == (
            id_, ts, minor, ns, bot, title)
    assert dict(edit_jobs.expand_edit_json(spark, base).dtypes)["length"] == "string"


def test_resize_writes_exact_file_count(spark):
    from tessera.session import new_work_dir
    from tessera.storage import data_files

    base = data_dir("sf0.01")
    for n in (3, 40):
        out = new_work_dir(spark, "resize")
        rows = bike_jobs.resize_dataset(spark, base, n_files=n, out=out)
        assert len(data_files(spark, out)) == n
        assert rows.count() == bike_jobs.trips(spark, base).count()


def test_station_coordinates_half_away_from_zero(spark):
    from decimal import ROUND_HALF_UP, Decimal

    base = data_dir("odd")
    got = [r["coords"] for r in bike_jobs.station_coordinates(spark, base).orderBy("rank").collect()]

    def five(x):
        return str(Decimal(repr(x)).quantize(Decimal("0.00001"), rounding=ROUND_HALF_UP))

    expected = sorted(f"{five(r['latitude'])},{five(r['longitude'])}" for r in stations(spark, base).collect())
    assert got == expected





@pytest.mark.parametrize("steps", [(("parquet", "orc"), ("orc", "csv")), (("csv", "tsv"), ("tsv", "text")),
                                   (("orc", "parquet"),)])
def test_format_copies_keep_rows(spark, steps):
    from tessera.session import new_work_dir
    from tessera.sources.bikes import FLAT_TRIP_SCHEMA, flatten_trips

    base = data_dir("odd")
    out = new_work_dir(spark, "convert")
    got = bike_jobs.convert_format(spark, base, steps=steps, out=out)
    final = bike_jobs.read_format(spark, f"{out}/{len(steps)}-{steps[-1][1]}", steps[-1][1], FLAT_TRIP_SCHEMA)
    source = flatten_trips(bike_jobs.trips(spark, base))
    assert Counter(map(tuple, final.collect())) == Counter(map(tuple, source.collect()))
    assert got.count() == source.count()


def test_page_rank_matches_power_iteration(spark):
    from tessera.operators.graph import page_rank

    edges = [("A", "B", 3), ("A", "C", 1), ("B", "A", 2), ("C", "C", 4), ("B", "D", 1), ("E", "A", 1)]  # D has no way out
    nodes, damping = "ABCDE", 0.85
    leaving = {v: sum(n for s, _, n in edges if s == v) for v in nodes}
    score = dict.fromkeys(nodes, 0.2)
    for _ in range(200):
        loose = sum(score[v] for v in nodes if not leaving[v])
        score = {v: 0.15 / 5 + damping * (loose / 5 + sum(score[s] * n / leaving[s] for s, d, n in edges if d == v))
                 for v in nodes}
    got = {r["node"]: r["score"] for r in page_rank(spark.createDataFrame(edges, "src string, dst string, n long")).collect()}
    assert got.keys() == score.keys() and all(abs(got[v] / score[v] - 1) < 1e-4 for v in nodes)
    assert page_rank(spark.createDataFrame([], "src string, dst string, n long")).count() == 0


def test_previous_row_crosses_partitions(spark):
    from pyspark.sql import functions as F
    from tessera.operators.ordering import with_previous

    rows = spark.range(500).repartition(7).select((F.col("id") * 3).alias("k"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = {r["k"]: r["p"] and r["p"]["k"] for r in with_previous(rows, ["k"], ["k"], "p").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert got == {3 * i: 3 * i - 3 if i else None for i in range(500)}


def test_surges_compare_whole_numbers(spark):
    from tessera.streaming.jobs import surges

    counts = spark.createDataFrame([(1, "a", 1), (3, "a", 3), (3, "a", 4), (3, "b", 5), (3, "c", 4), (1, "d", 99), (4, "e", 5)],
                                   "interval long, page string, n long")
    got = sorted(tuple(r) for r in surges(counts, "page", 5).collect())
    assert got == [(3, "b", 5, 0.0), (4, "e", 5, 0.0)]
