"""Independent DuckDB statements of the results of the edit-feed jobs, over ``edit_events`` as a view."""

_GOOD = ("CASE WHEN json_valid(payload) THEN json_type(payload::JSON) = 'OBJECT' ELSE false END "
         "AND starts_with(trim(payload), '{') AND ends_with(trim(payload), '}')")

SPLIT_CORRUPT_EDITS = f"SELECT event_offset, NOT coalesce({_GOOD}, false) AS corrupt, payload FROM edit_events"

NORMALIZE_EDITS = f"""
SELECT event_offset, json_extract_string(payload, '$.user') AS user,
       json_extract_string(payload, '$.server_url') || '/wiki/'
         || replace(json_extract_string(payload, '$.title'), ' ', '_') AS pageUrl,
       json_extract_string(payload, '$.id') AS id, TRY_CAST(json_extract(payload, '$.timestamp') AS BIGINT) AS timestamp
FROM edit_events
WHERE {_GOOD} AND json_type(payload, '$.server_url') = 'VARCHAR' AND json_type(payload, '$.title') = 'VARCHAR'"""


def _number(path: str, parent: str) -> str:
    return (f"CASE WHEN json_type(payload, '{parent}') = 'OBJECT' AND json_type(payload, '{path}') IN "
            f"('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(payload, '{path}') AS BIGINT) END")


SELECT_JSON_PATHS = f"""
SELECT event_offset, json_extract_string(payload, '$.title') AS title,
       {_number('$.length.new', '$.length')} AS length_new,
       {_number('$.revision.new.id', '$.revision.new')} AS revision_new_id,
       {_number('$.revision.old', '$.revision')} AS revision_old
FROM edit_events WHERE {_GOOD}"""

HOURLY_EDIT_ACTIVITY = f"""
WITH e AS (SELECT n.*, json_extract_string(payload, '$.server_url') AS server_url
           FROM ({NORMALIZE_EDITS}) n JOIN edit_events USING (event_offset))
SELECT server_url,
       make_timestamp((floor(timestamp / 3600) * 3600 * 1000000)::BIGINT) AS hour,
       count(*) AS edits, count(DISTINCT user) AS editors, count(DISTINCT pageUrl) AS pages
FROM e GROUP BY ALL"""

# Working sessions: a user's edits, each payload once, cut where more than half an hour passes.
EDIT_SESSIONS = f"""
WITH e AS (SELECT DISTINCT ON (payload) n.user, n.timestamp AS t, n.pageUrl, payload
           FROM ({NORMALIZE_EDITS}) n JOIN edit_events USING (event_offset)
           WHERE json_type(payload, '$.user') = 'VARCHAR' AND json_type(payload, '$.timestamp') IN ('BIGINT', 'UBIGINT')
             AND n.timestamp IS NOT NULL),
g AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY user ORDER BY t) > 1800, true)::INT AS opens FROM e),
s AS (SELECT *, sum(opens) OVER (PARTITION BY user ORDER BY t, opens DESC ROWS UNBOUNDED PRECEDING) AS k FROM g)
SELECT user, min(t) AS started, max(t) AS ended, count(*) AS edits, count(DISTINCT pageUrl) AS pages
FROM s GROUP BY user, k"""

# Pages whose edits in ten minutes of arrival reach five times one more than their mean before.
BREAKING_PAGES = f"""
WITH c AS (SELECT floor(epoch(received_at) / 600)::BIGINT AS i, pageUrl, count(*) AS n
           FROM ({NORMALIZE_EDITS}) JOIN edit_events USING (event_offset) GROUP BY ALL),
b AS (SELECT c.*, i - (SELECT min(i) FROM c) AS k,
             coalesce((SELECT sum(n) FROM c p WHERE p.pageUrl = c.pageUrl AND p.i < c.i), 0)::BIGINT AS seen FROM c)
SELECT make_timestamp(i * 600000000) AS interval_start, pageUrl, n, seen / k AS baseline
FROM b WHERE k > 0 AND n * k >= 5 * (seen + k)"""
