"""Each job against an independent DuckDB statement of its result, on the same raw tables."""

from __future__ import annotations

import pytest

from tessera.plans import (bike_jobs, bike_sql, edit_jobs, edit_sql, flight_jobs, flight_sql, part_jobs, text_jobs,
                           text_sql)
from tests.conftest import assert_same_rows, data_dir, duck_for, duck_rows, spark_rows





MORE = [
    (bike_jobs.load_stations, bike_sql.LOAD_STATIONS, {}),
    (bike_jobs.column_stats, bike_sql.COLUMN_STATS, {}),
    (bike_jobs.scale_features, bike_sql.SCALE_FEATURES, {}),
    (bike_jobs.trips_per_station, bike_sql.TRIPS_PER_STATION, {}),
    (bike_jobs.resize_dataset, bike_sql.RESIZED_TRIPS, {"n_files": 3}),
    (edit_jobs.split_corrupt_edits, edit_sql.SPLIT_CORRUPT_EDITS, {}),
    (edit_jobs.normalize_edits, edit_sql.NORMALIZE_EDITS, {}),
    (edit_jobs.select_json_paths, edit_sql.SELECT_JSON_PATHS, {}),
    (bike_jobs.station_coordinates, bike_sql.STATION_COORDINATES, {}),
    (bike_jobs.kmeans_cost, bike_sql.KMEANS_COST, {}),
    (bike_jobs.unscale_centroids, bike_sql.UNSCALE_CENTROIDS, {}),
    (bike_jobs.cluster_plot_table, bike_sql.CLUSTER_PLOT_TABLE, {}),
    (bike_jobs.load_trips, bike_sql.LOAD_TRIPS, {}),
    (bike_jobs.convert_format, bike_sql.CONVERTED_TRIPS, {}),
    (flight_jobs.rows_to_json, flight_sql.ROWS_TO_JSON, {}),
    (flight_jobs.carrier_delays, flight_sql.CARRIER_DELAYS, {}),
    (edit_jobs.hourly_edit_activity, edit_sql.HOURLY_EDIT_ACTIVITY, {}),
    (bike_jobs.bike_moves, bike_sql.BIKE_MOVES, {}),
    (bike_jobs.dock_needs, bike_sql.DOCK_NEEDS, {}),
    (flight_jobs.missed_connections, flight_sql.MISSED_CONNECTIONS, {}),
    (text_jobs.speaker_words, text_sql.SPEAKER_WORDS, {}),
    (edit_jobs.edit_sessions, edit_sql.EDIT_SESSIONS, {}),
    (text_jobs.tokenize, text_sql.TOKENIZE, {}),
    (text_jobs.rank_mail, text_sql.RANK_MAIL, {}),
    (text_jobs.pack_mail_files, text_sql.MAIL_FILES, {}),
    (text_jobs.spam_classifier, text_sql.SPAM_CLASSIFIER, {}),
    (part_jobs.array_fold, part_jobs.ARRAY_FOLD, {}),
    (bike_jobs.busiest_station_pairs, bike_sql.BUSIEST_STATION_PAIRS, {"k": 20}),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql,kw", MORE, ids=[c[0].__name__ for c in MORE])
def test_more_jobs_match_sql(spark, folder, job, sql, kw):
    base = data_dir(folder)
    assert_same_rows(spark_rows(job(spark, base, **kw)), duck_rows(duck_for(base), sql))
