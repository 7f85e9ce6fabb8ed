"""Independent DuckDB statements of the results of the bike jobs, over the raw line tables as views."""

_INT = "[+-]?[0-9]+"


def _strict(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '{_INT}') THEN try_cast({x} AS INTEGER) END"


_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE = r"[0-9]+[^0-9]+[0-9]+[^0-9]+[0-9]+([^0-9].*)?"

# Stations: seven fields, strict numbers, a month-first date of three digit runs.
STATIONS_CTE = f"""
station_fields AS (
  SELECT line_no, line, string_split(line, ',') AS f, regexp_extract_all(string_split(line, ',')[7], '[0-9]+') AS d
  FROM station_lines
), stations AS (
  SELECT line_no, {_strict('f[1]')} AS id, f[2] AS name,
         CAST(f[3] AS DOUBLE) AS latitude, CAST(f[4] AS DOUBLE) AS longitude,
         {_strict('f[5]')} AS capacity, {_strict('f[6]')} AS landmark,
         {{'year': try_cast(d[3] AS INTEGER), 'month': try_cast(d[1] AS INTEGER), 'day': try_cast(d[2] AS INTEGER)}}
           AS onlineDate
  FROM station_fields
  WHERE NOT starts_with(line, 'id') AND len(f) = 7
    AND {_strict('f[1]')} IS NOT NULL AND {_strict('f[5]')} IS NOT NULL AND {_strict('f[6]')} IS NOT NULL
    AND regexp_full_match(f[3], '{_DEC}') AND regexp_full_match(f[4], '{_DEC}')
    AND regexp_full_match(f[7], '{_DATE}')
    AND try_cast(d[1] AS INTEGER) IS NOT NULL AND try_cast(d[2] AS INTEGER) IS NOT NULL
    AND try_cast(d[3] AS INTEGER) IS NOT NULL
)"""

LOAD_STATIONS = f"WITH {STATIONS_CTE} SELECT * FROM stations"

COLUMN_STATS = f"""WITH {STATIONS_CTE}
SELECT 'latitude' AS "column", avg(latitude) AS avg, min(latitude) AS min, max(latitude) AS max,
       max(latitude) - min(latitude) AS span FROM stations
UNION ALL
SELECT 'longitude', avg(longitude), min(longitude), max(longitude), max(longitude) - min(longitude) FROM stations"""

SCALE_FEATURES = f"""WITH {STATIONS_CTE}, s AS (
  SELECT avg(latitude) AS la, max(latitude) - min(latitude) AS ls,
         avg(longitude) AS oa, max(longitude) - min(longitude) AS os FROM stations)
SELECT line_no, id, CASE WHEN ls = 0 THEN 0.0 ELSE (latitude - la) / ls END AS lat_scaled,
       CASE WHEN os = 0 THEN 0.0 ELSE (longitude - oa) / os END AS lon_scaled
FROM stations, s"""

_DT = (r"[0-9]+[^0-9\s]+[0-9]+[^0-9\s]+[0-9]+([^0-9\s]\S*)?\s+"
       r"[0-9]+[^0-9\s]+[0-9]+([^0-9\s]+[0-9]+([^0-9\s]\S*)?)?")


def _dt_ok(x: str) -> str:
    return (f"(regexp_full_match({x}, '{_DT}') AND list_bool_and(list_transform("
            f"regexp_extract_all({x}, '[0-9]+')[1:6], lambda v: try_cast(v AS INTEGER) IS NOT NULL)))")


# Trips: twelve fields (the last keeps any rest), strict ints, positional date-times.
TRIPS_CTE = f"""
trip_parts AS (
  SELECT file_name, line_no, line,
         regexp_extract(line, '^' || repeat('([^,]*),', 11) || '(.*)$',
                        ['c1','c2','c3','c4','c5','c6','c7','c8','c9','c10','c11','c12']) AS p
  FROM trip_lines WHERE NOT starts_with(line, 'trip') AND regexp_full_match(line, '([^,]*,){{11}}.*')
), trips AS (
  SELECT file_name, line_no, {_strict('p.c1')} AS tripId, {_strict('p.c4')} AS bikeId,
         {_strict('p.c5')} AS tripDuration, {_strict('p.c6')} AS fromStationId, p.c7 AS fromStationName,
         {_strict('p.c8')} AS toStationId, p.c9 AS toStationName, p.c10 AS userType
  FROM trip_parts
  WHERE {_strict('p.c1')} IS NOT NULL AND {_strict('p.c4')} IS NOT NULL AND {_strict('p.c5')} IS NOT NULL
    AND {_strict('p.c6')} IS NOT NULL AND {_strict('p.c8')} IS NOT NULL AND {_dt_ok('p.c2')} AND {_dt_ok('p.c3')}
)"""

TRIPS_PER_STATION = f"""WITH {STATIONS_CTE}, {TRIPS_CTE},
first_station AS (SELECT id, arg_min(name, line_no) AS name, arg_min(capacity, line_no) AS capacity
                  FROM stations GROUP BY id),
per AS (SELECT fromStationId AS station_id, count(*) AS n, sum(tripDuration)::BIGINT AS total_duration
        FROM trips GROUP BY fromStationId)
SELECT per.station_id, s.name, s.capacity, per.n, per.total_duration
FROM per LEFT JOIN first_station s ON per.station_id = s.id"""

RESIZED_TRIPS = f"WITH {TRIPS_CTE} SELECT file_name, line_no, tripId, tripDuration FROM trips"


def _five(x: str) -> str:
    """Five decimals of the shortest decimal form, rounded half away from zero."""
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 18)), 5) AS DECIMAL(38, 5))::VARCHAR"


STATION_COORDINATES = f"""WITH {STATIONS_CTE}, c AS (SELECT {_five('latitude')} || ',' || {_five('longitude')} AS coords
                                            FROM stations)
SELECT row_number() OVER (ORDER BY coords) AS rank, coords FROM c"""

# Scaled stations and the check centres: the ten kept stations with the smallest line numbers.
_SCALED = f"""{STATIONS_CTE}, s AS (
  SELECT avg(latitude) AS la, max(latitude) - min(latitude) AS ls,
         avg(longitude) AS oa, max(longitude) - min(longitude) AS os FROM stations),
scaled AS (
  SELECT line_no, latitude, longitude, CASE WHEN ls = 0 THEN 0.0 ELSE (latitude - la) / ls END AS x,
         CASE WHEN os = 0 THEN 0.0 ELSE (longitude - oa) / os END AS y FROM stations, s),
centres AS (SELECT (row_number() OVER (ORDER BY line_no) - 1)::INTEGER AS cluster, x, y
            FROM scaled ORDER BY line_no LIMIT 10)"""

KMEANS_COST = f"""WITH {_SCALED}
SELECT coalesce(sum(d2), 0.0) AS cost FROM (SELECT d2 FROM scaled p, LATERAL (
  SELECT min((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y)) AS d2 FROM centres c))"""

UNSCALE_CENTROIDS = f"""WITH {_SCALED}, u AS (
  SELECT cluster, ls * x + la AS latitude, os * y + oa AS longitude FROM centres, s)
SELECT cluster, latitude, longitude, {_five('latitude')} || ',' || {_five('longitude')} AS text FROM u"""

CLUSTER_PLOT_TABLE = f"""WITH {_SCALED}
SELECT 'point' AS kind, latitude, longitude FROM stations
UNION ALL
SELECT 'center', ls * x + la, os * y + oa FROM centres, s"""


def _dt_part(x: str, date: bool, i: int) -> str:
    part = 1 if date else 2
    return f"try_cast(regexp_extract_all(string_split_regex({x}, '\\s+')[{part}], '[0-9]+')[{i}] AS INTEGER)"


def _dt_struct(x: str) -> str:
    second = (f"coalesce({_dt_part(x, False, 3)}, 0)")
    return (f"{{'ymd': {{'year': {_dt_part(x, True, 3)}, 'month': {_dt_part(x, True, 1)}, "
            f"'day': {_dt_part(x, True, 2)}}}, 'hms': {{'hour': {_dt_part(x, False, 1)}, "
            f"'minute': {_dt_part(x, False, 2)}, 'second': {second}}}}}")


LOAD_TRIPS = f"""WITH {TRIPS_CTE}
SELECT t.file_name, t.line_no, t.tripId, {_dt_struct('p.c2')} AS startTime, {_dt_struct('p.c3')} AS stopTime,
       t.bikeId, t.tripDuration, t.fromStationId, t.fromStationName, t.toStationId, t.toStationName, t.userType,
       p.c11 AS gender, p.c12 AS birthday
FROM trips t JOIN trip_parts USING (file_name, line_no)"""

CONVERTED_TRIPS = f"""WITH {TRIPS_CTE}
SELECT t.tripId, t.bikeId, t.tripDuration, t.fromStationId, t.toStationId, t.userType,
       {_dt_part('p.c2', True, 3)} AS start_year, {_dt_part('p.c2', True, 1)} AS start_month,
       {_dt_part('p.c2', True, 2)} AS start_day
FROM trips t JOIN trip_parts USING (file_name, line_no)"""

BUSIEST_STATION_PAIRS = f"""WITH {STATIONS_CTE}, {TRIPS_CTE},
per AS (SELECT fromStationId AS from_id, toStationId AS to_id, count(*) AS n, avg(tripDuration)::DOUBLE AS avg_duration
        FROM trips GROUP BY ALL),
best AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, from_id, to_id) AS INTEGER) AS rank, * FROM per
         ORDER BY n DESC, from_id, to_id LIMIT 20),
names AS (SELECT id, arg_min(name, line_no) AS name FROM stations GROUP BY id)
SELECT best.rank, best.from_id, f.name AS from_name, best.to_id, t.name AS to_name, best.n, best.avg_duration
FROM best LEFT JOIN names f ON best.from_id = f.id LEFT JOIN names t ON best.to_id = t.id"""


def _moment(x: str) -> str:
    part = [_dt_part(x, True, i) for i in (3, 1, 2)] + [_dt_part(x, False, i) for i in (1, 2)]
    second = f"coalesce({_dt_part(x, False, 3)}, 0)"
    text = "printf('%04d-%02d-%02d %02d:%02d:%02d', " + ", ".join([*part, second]) + ")"
    return f"CASE WHEN {second} < 60 AND {part[3]} < 24 THEN try_cast({text} AS TIMESTAMP) END"


# Trips with real times, the first row of each trip id.
_TIMED_TRIPS = f"""{TRIPS_CTE}, timed AS (
  SELECT t.*, {_moment('p.c2')} AS begun, {_moment('p.c3')} AS ended
  FROM (SELECT DISTINCT * FROM trips) t JOIN (SELECT DISTINCT file_name, line_no, p FROM trip_parts) USING (file_name, line_no)
), once AS (
  SELECT DISTINCT ON (tripId) * FROM timed WHERE begun IS NOT NULL AND ended IS NOT NULL ORDER BY tripId, file_name, line_no
)"""

# Bikes found at another station than the one where their last trip ended.
BIKE_MOVES = f"""WITH {_TIMED_TRIPS}, linked AS (
  SELECT *, lag(toStationId) OVER w AS was, lag(ended) OVER w AS left_at
  FROM once WINDOW w AS (PARTITION BY bikeId ORDER BY begun, tripId))
SELECT tripId AS trip_id, bikeId AS bike_id, was AS from_station_id, fromStationId AS to_station_id, left_at, begun AS found_at
FROM linked WHERE was <> fromStationId"""

# Swings of each station's stock within a day: the balance after each change, over all changes up to its second.
DOCK_NEEDS = f"""WITH {STATIONS_CTE}, {_TIMED_TRIPS}, changes AS (
  SELECT fromStationId AS station_id, begun AS moment, -1 AS change FROM once
  UNION ALL SELECT toStationId, ended, 1 FROM once
), balances AS (
  SELECT *, moment::DATE AS day, sum(change) OVER (PARTITION BY station_id, moment::DATE ORDER BY moment) AS balance FROM changes
), days AS (
  SELECT station_id, day, count(*) FILTER (WHERE change < 0) AS taken, count(*) FILTER (WHERE change > 0) AS brought,
         least(min(balance), 0)::BIGINT AS lowest, greatest(max(balance), 0)::BIGINT AS highest
  FROM balances GROUP BY ALL
), docks AS (SELECT id AS station_id, arg_min(capacity, line_no) AS capacity FROM stations GROUP BY id)
SELECT station_id, day, taken, brought, lowest, highest, capacity, highest - lowest > capacity AS short
FROM days LEFT JOIN docks USING (station_id)"""

# Bikes at each station, by the last trip of every bike.
PARKED_BIKES = f"""WITH {TRIPS_CTE}, ended AS (
  SELECT t.*, {_moment('p.c3')} AS moment
  FROM (SELECT DISTINCT * FROM trips) t JOIN (SELECT DISTINCT file_name, line_no, p FROM trip_parts) USING (file_name, line_no)
), last AS (
  SELECT DISTINCT ON (bikeId) * FROM ended WHERE moment IS NOT NULL
  ORDER BY bikeId, moment DESC, tripId DESC, file_name DESC, line_no DESC)
SELECT toStationId AS station_id, count(*) AS bikes, max(moment) AS last_return FROM last GROUP BY toStationId"""
