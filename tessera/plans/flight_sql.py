"""Independent DuckDB statements of the results of the flight jobs, over the raw line tables as views."""


def _int(k: int) -> str:
    """Field ``k`` (1-based) as a strict int, -1 when it is not a signed decimal integer."""
    return (f"coalesce(CASE WHEN regexp_full_match(f[{k}], '[+-]?[0-9]+') "
            f"THEN try_cast(f[{k}] AS INTEGER) END, -1)")


_DATE = ", ".join(f"'{n}': {_int(k)}" for k, n in
                  [(1, "year"), (2, "month"), (3, "dayOfMonth"), (4, "dayOfWeek")])
_TIMES = ", ".join(f"'{n}': {_int(k)}" for k, n in
                   [(5, "depTime"), (6, "crsDepTime"), (7, "arrTime"), (8, "crsArrTime"), (12, "actualElapsedTime"),
                    (13, "crsElapsedTime"), (14, "airTime"), (15, "arrDelay"), (16, "depDelay"), (20, "taxiIn"),
                    (21, "taxiOut")])

# Typed flights from accepted lines: not a header, at least 29 fields, a non-empty 29th.
FLIGHTS_CTE = f"""
split_lines AS (
  SELECT file_name, line_no, line, string_split(line, ',') AS f FROM flight_lines
), flights AS (
  SELECT file_name, line_no, {{{_DATE}}} AS date, {{{_TIMES}}} AS times,
         f[9] AS uniqueCarrier, {_int(10)} AS flightNum, f[11] AS tailNum, f[17] AS origin, f[18] AS dest,
         {_int(19)} AS distance, {_int(22)} AS canceled, f[23] AS cancellationCode, {_int(24)} AS diverted,
         {_int(25)} AS carrierDelay, {_int(26)} AS weatherDelay, {_int(27)} AS nasDelay,
         {_int(28)} AS securityDelay, {_int(29)} AS lateAircraftDelay
  FROM split_lines WHERE f[1] <> 'Year' AND len(f) >= 29 AND f[29] <> ''
)"""

LOAD_FLIGHTS = f"WITH {FLIGHTS_CTE} SELECT * FROM flights"

FLIGHT_REJECTS = """
WITH s AS (SELECT file_name, line_no, line, string_split(line, ',') AS f FROM flight_lines)
SELECT file_name, line_no, line, CASE WHEN len(f) < 29 THEN 'short' ELSE 'empty_last' END AS reason
FROM s WHERE f[1] <> 'Year' AND (len(f) < 29 OR f[29] = '')"""

FLIGHT_TOTALS = f"""WITH {FLIGHTS_CTE}
SELECT count(*) AS total, count(*) FILTER (WHERE canceled > 0) AS canceled FROM flights"""

CANCELED_FLIGHTS = f"WITH {FLIGHTS_CTE} SELECT * FROM flights WHERE canceled > 0"

CANCELLATIONS_BY_MONTH = f"""WITH {FLIGHTS_CTE}
SELECT date.month AS month, count(*) AS n FROM flights WHERE canceled > 0 GROUP BY date.month"""

FLIGHTS_IN_JANUARY = f"WITH {FLIGHTS_CTE} SELECT * FROM flights WHERE date.month = 1"

ROUTE_COUNTS = f"""WITH {FLIGHTS_CTE}
SELECT origin, dest, count(*) AS n FROM flights GROUP BY origin, dest ORDER BY origin, dest"""

BUSIEST_ROUTES = f"""WITH {FLIGHTS_CTE}, r AS (SELECT origin, dest, count(*) AS n FROM flights GROUP BY origin, dest)
SELECT CAST(row_number() OVER (ORDER BY n DESC, origin, dest) AS INTEGER) AS rank, origin, dest, n
FROM r ORDER BY n DESC, origin, dest LIMIT 20"""

FLIGHTS_CHRONOLOGICAL = f"""WITH {FLIGHTS_CTE}
SELECT file_name, line_no,
       row_number() OVER (ORDER BY date.year, date.month, date.dayOfMonth, times.depTime, times.crsDepTime,
                                   times.arrTime, times.crsArrTime, file_name, line_no) AS rank,
       date, times
FROM flights"""

FLIGHTS_BY_AIRPORT = f"""WITH {FLIGHTS_CTE}
SELECT file_name, line_no, row_number() OVER (ORDER BY origin, dest DESC, file_name, line_no) AS rank, origin, dest
FROM flights"""

LABEL_FLIGHT_DATES = f"""WITH {FLIGHTS_CTE}
SELECT file_name, line_no,
       CASE WHEN date.year < 0 THEN '-' ELSE '' END || lpad(abs(date.year)::VARCHAR, greatest(4, length(abs(date.year)::VARCHAR))::INTEGER, '0')
       || '-' || CASE WHEN date.month < 0 THEN '-' ELSE '' END
       || lpad(abs(date.month)::VARCHAR, greatest(2, length(abs(date.month)::VARCHAR))::INTEGER, '0')
       || '-' || CASE WHEN date.dayOfMonth < 0 THEN '-' ELSE '' END
       || lpad(abs(date.dayOfMonth)::VARCHAR, greatest(2, length(abs(date.dayOfMonth)::VARCHAR))::INTEGER, '0')
       || ' (' || CASE date.dayOfWeek WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday'
                    WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' WHEN 7 THEN 'Sunday'
                    ELSE '' END || ')' AS label
FROM flights"""

MONTHLY_DELAY_SHARES = f"""WITH {FLIGHTS_CTE}, d AS (
  SELECT date.year AS year, date.month AS month, times.crsElapsedTime AS elapsed,
         carrierDelay > 0 OR weatherDelay > 0 OR nasDelay > 0 OR lateAircraftDelay > 0 AS delayed,
         carrierDelay, weatherDelay, nasDelay, lateAircraftDelay FROM flights
), t AS (
  SELECT year, month, sum(elapsed) AS elapsed,
         coalesce(sum(carrierDelay) FILTER (WHERE delayed), 0) AS carrier,
         coalesce(sum(weatherDelay) FILTER (WHERE delayed), 0) AS weather,
         coalesce(sum(nasDelay) FILTER (WHERE delayed), 0) AS nas,
         coalesce(sum(lateAircraftDelay) FILTER (WHERE delayed), 0) AS late_aircraft,
         count(*) FILTER (WHERE delayed) AS delayed_flights
  FROM d GROUP BY year, month)
SELECT year, month,
       CASE WHEN elapsed = 0 THEN NULL ELSE 100.0 * carrier / elapsed END::DOUBLE AS carrier_pct,
       CASE WHEN elapsed = 0 THEN NULL ELSE 100.0 * weather / elapsed END::DOUBLE AS weather_pct,
       CASE WHEN elapsed = 0 THEN NULL ELSE 100.0 * nas / elapsed END::DOUBLE AS nas_pct,
       CASE WHEN elapsed = 0 THEN NULL ELSE 100.0 * late_aircraft / elapsed END::DOUBLE AS late_aircraft_pct
FROM t WHERE delayed_flights > 0"""

# Planes: nine fields or a tail number alone, tail numbers starting with N.
PLANES_CTE = """
plane_fields AS (SELECT line_no, string_split(line, ',') AS f FROM plane_lines),
planes AS (
  SELECT line_no, f[1] AS tailNum,
         CASE WHEN len(f) = 9 THEN f[2] ELSE '' END AS kind,
         CASE WHEN len(f) = 9 THEN f[3] ELSE '' END AS manufacturer,
         CASE WHEN len(f) = 9 THEN f[4] ELSE '' END AS issueDate,
         CASE WHEN len(f) = 9 THEN f[5] ELSE '' END AS model,
         CASE WHEN len(f) = 9 THEN f[6] ELSE '' END AS status,
         CASE WHEN len(f) = 9 THEN f[7] ELSE '' END AS aircraftType,
         CASE WHEN len(f) = 9 THEN f[8] ELSE '' END AS engineType,
         CASE WHEN len(f) = 9 THEN coalesce(CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+')
                                                 THEN try_cast(f[9] AS INTEGER) END, -1)
              ELSE 0 END AS year
  FROM plane_fields WHERE len(f) IN (1, 9) AND starts_with(f[1], 'N')
)"""

LOAD_PLANES = f"WITH {PLANES_CTE} SELECT * FROM planes"

FLIGHTS_WITH_PLANES = f"""WITH {FLIGHTS_CTE}, {PLANES_CTE}
SELECT CAST(row_number() OVER (ORDER BY f.file_name, f.line_no, p.line_no) AS INTEGER) AS rank,
       f.file_name, f.line_no, f.tailNum, p.line_no AS plane_line_no, p.kind, p.manufacturer, p.model, p.year
FROM flights f JOIN planes p ON f.tailNum = p.tailNum
ORDER BY f.file_name, f.line_no, p.line_no LIMIT 100"""

PREPARTITIONED_JOIN = f"""WITH {FLIGHTS_CTE}, {PLANES_CTE}
SELECT f.file_name, f.line_no, f.tailNum, p.kind, p.year FROM flights f JOIN planes p ON f.tailNum = p.tailNum"""

_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_QUOTED = '"(?:[^"]|"")*"'

# Quoted CSV fields: each field is a quoted run (doubled quotes inside) or an unquoted run without commas.
_CSV_FIELDS = (f"""list_transform(regexp_extract_all(line, '(?:^|,)({_QUOTED}|[^,"]*)', 1),
                        lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END)""")
_CSV_COUNT = (f"""length(regexp_replace(line, '{_QUOTED}', '', 'g'))
           - length(replace(regexp_replace(line, '{_QUOTED}', '', 'g'), ',', '')) + 1""")

# Airports: exactly seven fields, header skipped, numeric latitude and longitude.
AIRPORTS_CTE = f"""
airport_fields AS (SELECT line_no, {_CSV_FIELDS} AS f, {_CSV_COUNT} AS n FROM airport_lines),
airports AS (
  SELECT line_no, f[1] AS iata, f[2] AS airport, f[3] AS city, f[4] AS state, f[5] AS country,
         CAST(f[6] AS FLOAT) AS latitude, CAST(f[7] AS FLOAT) AS longitude
  FROM airport_fields
  WHERE n = 7 AND f[1] <> 'iata' AND regexp_full_match(f[6], '{_DECIMAL}') AND regexp_full_match(f[7], '{_DECIMAL}')
)"""

# Carriers: exactly two quoted fields, the unquoted Code header skipped.
CARRIERS_CTE = f"""
carrier_fields AS (SELECT line_no, line, {_CSV_FIELDS} AS f, {_CSV_COUNT} AS n FROM carrier_lines),
carriers AS (
  SELECT line_no, f[1] AS code, f[2] AS description FROM carrier_fields
  WHERE n = 2 AND split_part(line, ',', 1) <> 'Code'
)"""

LOAD_AIRPORTS = f"WITH {AIRPORTS_CTE} SELECT * FROM airports"
AIRPORTS_IN_CA = f"WITH {AIRPORTS_CTE} SELECT * FROM airports WHERE state = 'CA'"
AIRPORTS_OUTSIDE_USA = f"WITH {AIRPORTS_CTE} SELECT * FROM airports WHERE country <> 'USA'"
LOAD_CARRIERS = f"WITH {CARRIERS_CTE} SELECT * FROM carriers"
CARRIERS_WITH_PREFIX_U = f"""WITH {CARRIERS_CTE}
SELECT line_no, code AS carrier_code, description AS carrier_name FROM carriers WHERE starts_with(code, 'U')"""
CARRIERS_JSON_ROUNDTRIP = f"WITH {CARRIERS_CTE} SELECT code, description, line_no::BIGINT AS line_no FROM carriers"

FLIGHTS_WITH_ORIGIN = f"""WITH {FLIGHTS_CTE}, {AIRPORTS_CTE}
SELECT f.file_name, f.line_no, f.origin, a.airport AS origin_airport,
       row_number() OVER (ORDER BY f.date.year, f.date.month, f.date.dayOfMonth, f.times.depTime,
                          f.times.crsDepTime, f.times.arrTime, f.times.crsArrTime, f.file_name, f.line_no,
                          a.airport) AS rank
FROM flights f JOIN airports a ON f.origin = a.iata WHERE f.date.month = 1"""

FLIGHTS_WITH_ENDPOINTS = f"""WITH {FLIGHTS_CTE}, {AIRPORTS_CTE}
SELECT f.file_name, f.line_no, f.origin, o.airport AS origin_airport, f.dest, d.airport AS dest_airport
FROM flights f JOIN airports o ON f.origin = o.iata JOIN airports d ON f.dest = d.iata"""

FLIGHTS_ENRICHED = f"""WITH {FLIGHTS_CTE}, {AIRPORTS_CTE}, {PLANES_CTE}
SELECT f.file_name, f.line_no, o.airport AS origin_airport, d.airport AS dest_airport, p.kind AS plane_kind
FROM flights f JOIN airports o ON f.origin = o.iata JOIN airports d ON f.dest = d.iata
JOIN planes p ON f.tailNum = p.tailNum WHERE f.date.month = 1"""

ROUTES_NAMED = f"""WITH {FLIGHTS_CTE}, {AIRPORTS_CTE},
routes AS (SELECT origin, dest, count(*) AS n FROM flights GROUP BY origin, dest)
SELECT r.origin, o.airport AS origin_airport, r.dest, d.airport AS dest_airport, r.n
FROM routes r JOIN airports o ON r.origin = o.iata JOIN airports d ON r.dest = d.iata"""

JOIN_AUDIT = f"""WITH {FLIGHTS_CTE}, {AIRPORTS_CTE}
SELECT (SELECT count(*) FROM flights) AS left_rows,
       (SELECT count(*) FROM flights f JOIN airports a ON f.origin = a.iata) AS joined_rows,
       (SELECT count(*) FROM flights) = (SELECT count(*) FROM flights f JOIN airports a ON f.origin = a.iata)
         AS matches"""

DEPARTURES_TO_S = f"""WITH {FLIGHTS_CTE}, {AIRPORTS_CTE}
SELECT count(*) AS n FROM flights f JOIN airports a ON f.origin = a.iata WHERE starts_with(f.dest, 'S')"""

ROWS_TO_JSON = f"""WITH {CARRIERS_CTE}
SELECT line_no, json_object('code', code, 'description', description)::VARCHAR AS json FROM carriers"""


def _nullable(k: int) -> str:
    return f"CASE WHEN regexp_full_match(f[{k}], '[+-]?[0-9]+') THEN try_cast(f[{k}] AS INTEGER) END"


CARRIER_DELAYS = f"""WITH {CARRIERS_CTE},
ok AS (SELECT string_split(line, ',') AS f FROM flight_lines),
fl AS (SELECT f[9] AS carrier, {_nullable(22)} AS canceled, {_nullable(15)} AS arr_delay
       FROM ok WHERE f[1] <> 'Year' AND len(f) >= 29 AND f[29] <> ''),
per AS (SELECT carrier, count(*) AS flights, count(*) FILTER (WHERE canceled > 0) AS canceled,
               avg(arr_delay)::DOUBLE AS avg_arr_delay FROM fl GROUP BY carrier),
names AS (SELECT code, arg_min(description, line_no) AS description FROM carriers GROUP BY code)
SELECT per.carrier, names.description, per.flights, per.canceled, per.avg_arr_delay
FROM per LEFT JOIN names ON per.carrier = names.code"""

# Onward flights missed, by comparing every late flight with every flight from its destination.
MISSED_CONNECTIONS = f"""WITH {FLIGHTS_CTE}, known AS (
  SELECT *, row_number() OVER () AS id, times.crsDepTime AS dep, times.crsArrTime AS arr,
         try_cast(printf('%04d-%02d-%02d', date.year, date.month, date.dayOfMonth) AS DATE) AS day
  FROM flights WHERE canceled <= 0 AND date.year > 0
), flown AS (
  SELECT *, epoch(day) / 60 + dep // 100 * 60 + dep % 100 + times.depDelay AS leaves,
         epoch(day) / 60 + arr // 100 * 60 + arr % 100 + CASE WHEN arr < dep THEN 1440 ELSE 0 END AS due
  FROM known WHERE day IS NOT NULL AND dep BETWEEN 0 AND 2359 AND dep % 100 < 60
)
SELECT l.file_name, l.line_no, l.dest, l.times.arrDelay AS arr_delay, count(o.id) AS missed
FROM flown l LEFT JOIN flown o ON o.origin = l.dest AND o.leaves >= l.due + 30
  AND o.leaves < l.due + 30 + l.times.arrDelay AND o.id <> l.id
WHERE l.times.arrDelay > 0 AND l.diverted <= 0 AND l.arr BETWEEN 0 AND 2359 AND l.arr % 100 < 60
GROUP BY l.id, l.file_name, l.line_no, l.dest, l.times.arrDelay"""
