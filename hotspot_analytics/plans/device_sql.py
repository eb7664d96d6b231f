"""Reference SQL (DuckDB dialect) stating what the jobs of ``device_jobs`` return."""

from .log_sql import _LENIENT_ALIASED, _full_lower, INCREMENTAL_LOG_LOAD_SQL, parse_stage_sql

DEVICE_SESSIONS_SQL = """
WITH f AS (
  SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY src_mac, hotspot_id ORDER BY "timestamp") AS pause
  FROM connections WHERE hotspot_id IS NOT NULL),
s AS (
  SELECT *, sum(CASE WHEN pause <= INTERVAL 1 HOUR THEN 0 ELSE 1 END)
              OVER (PARTITION BY src_mac, hotspot_id ORDER BY "timestamp") AS session
  FROM f)
SELECT src_mac, hotspot_id, min("timestamp") AS session_start, max("timestamp") AS session_end,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) // 1000000 AS duration_seconds,
       count(*) AS connections, CAST(coalesce(sum(packet_size), 0) AS BIGINT) AS total_bytes,
       count(DISTINCT dst_ip) AS destinations
FROM s GROUP BY src_mac, hotspot_id, session
"""

SOURCE_ADDRESS_HISTORY_SQL = """
WITH f AS (
  SELECT *, CASE WHEN src_mac = lag(src_mac) OVER w THEN 0 ELSE 1 END AS changed
  FROM connections WHERE hotspot_id IS NOT NULL
  WINDOW w AS (PARTITION BY hotspot_id, src_ip ORDER BY "timestamp", id)),
r AS (SELECT *, sum(changed) OVER (PARTITION BY hotspot_id, src_ip ORDER BY "timestamp", id
                                   ROWS UNBOUNDED PRECEDING) AS period FROM f)
SELECT hotspot_id, src_ip, CAST(period AS BIGINT) AS period, src_mac, min("timestamp") AS used_from,
       max("timestamp") AS used_to, count(*) AS connections
FROM r GROUP BY hotspot_id, src_ip, period, src_mac
"""

RETURNING_DEVICES_PER_MONTH_SQL = """
WITH s AS (SELECT DISTINCT hotspot_id, src_mac, date_trunc('month', timezone('UTC', "timestamp")) AS m
           FROM connections WHERE hotspot_id IS NOT NULL),
l AS (SELECT a.hotspot_id, a.m + INTERVAL 1 MONTH AS m, count(*) AS n FROM s a
      LEFT JOIN s b ON b.hotspot_id = a.hotspot_id AND b.src_mac = a.src_mac AND b.m = a.m + INTERVAL 1 MONTH
      WHERE b.m IS NULL GROUP BY 1, 2),
f AS (SELECT hotspot_id, src_mac, min(m) AS m FROM s GROUP BY 1, 2),
n AS (SELECT hotspot_id, m, count(*) AS n FROM f GROUP BY 1, 2),
a AS (SELECT hotspot_id, m, count(*) AS n FROM s GROUP BY 1, 2)
SELECT a.hotspot_id, CAST(year(a.m) AS INT) AS year, CAST(month(a.m) AS INT) AS month, a.n AS active_devices,
       coalesce(n.n, 0) AS new_devices, a.n - coalesce(n.n, 0) AS returning_devices,
       coalesce(l.n, 0) AS lapsed_devices
FROM a LEFT JOIN n USING (hotspot_id, m) LEFT JOIN l USING (hotspot_id, m)
"""

RECONCILE_DEVICE_STATE_SQL = """
WITH u AS (
  SELECT mac_address, hotspot_id, min(first_seen) AS f, max(last_seen) AS l,
         CAST(coalesce(sum(total_connections), 0) AS BIGINT) AS n, CAST(coalesce(sum(total_bytes), 0) AS BIGINT) AS b
  FROM users WHERE hotspot_id IS NOT NULL GROUP BY 1, 2),
c AS (
  SELECT src_mac AS mac_address, hotspot_id, min("timestamp") AS f, max("timestamp") AS l, count(*) AS n,
         CAST(coalesce(sum(packet_size), 0) AS BIGINT) AS b
  FROM connections WHERE hotspot_id IS NOT NULL GROUP BY 1, 2)
SELECT mac_address, hotspot_id,
       CASE WHEN u.n IS NULL THEN 'no_state' WHEN c.n IS NULL THEN 'no_facts' ELSE 'differs' END AS status,
       u.f AS stored_first_seen, c.f AS fact_first_seen, u.l AS stored_last_seen, c.l AS fact_last_seen,
       u.n AS stored_connections, c.n AS fact_connections, u.b AS stored_bytes, c.b AS fact_bytes
FROM u FULL JOIN c USING (mac_address, hotspot_id)
WHERE (u.f, u.l, u.n, u.b) IS DISTINCT FROM (c.f, c.l, c.n, c.b)
"""

SEAL_LOG_FILES_SQL = """
WITH b AS (
  SELECT file, (line_no - 1) // 1000 AS block, count(*) AS n,
         sha256(string_agg(line || chr(10), '' ORDER BY line_no, line)) AS digest
  FROM log_lines GROUP BY 1, 2)
SELECT file, CAST(sum(n) AS BIGINT) AS lines, sha256(string_agg(digest, '' ORDER BY block)) AS sha256
FROM b GROUP BY file
"""

EXPIRE_RAW_LOGS_SQL = """
SELECT file, line_no, mtime, line FROM log_lines WHERE mtime >= TIMESTAMPTZ '2025-06-15 00:00:00+00'
"""

BACKFILL_MISSING_FACTS_SQL = parse_stage_sql() + """
, e AS (
  SELECT v.*, h.id AS hotspot_id,
         row_number() OVER (PARTITION BY h.id, "timestamp", src_mac, src_ip, src_port, dst_ip, dst_port,
                                         protocol, packet_size ORDER BY file, line_no) AS copy
  FROM v LEFT JOIN (SELECT name, min(id) AS id FROM hotspots GROUP BY name) h ON h.name = v.hotspot_name
  WHERE status = 'ok' AND reject_reason IS NULL),
c AS (
  SELECT hotspot_id, "timestamp", src_mac, src_ip, src_port, dst_ip, dst_port, protocol, packet_size, count(*) AS n
  FROM connections WHERE hotspot_id IS NOT NULL GROUP BY ALL)
SELECT file, line_no, hotspot_name, e."timestamp", e.src_mac, e.src_ip, e.src_port, e.dst_ip, e.dst_port,
       e.protocol, e.packet_size
FROM e LEFT JOIN c ON e.hotspot_id = c.hotspot_id AND e."timestamp" = c."timestamp" AND e.src_mac = c.src_mac
  AND e.src_ip = c.src_ip AND e.dst_ip = c.dst_ip AND e.src_port IS NOT DISTINCT FROM c.src_port
  AND e.dst_port IS NOT DISTINCT FROM c.dst_port AND e.protocol IS NOT DISTINCT FROM c.protocol
  AND e.packet_size IS NOT DISTINCT FROM c.packet_size
WHERE e.copy > coalesce(c.n, 0)
"""

MERGE_CASE_VARIANT_HOTSPOTS_SQL = """
WITH g AS (SELECT DISTINCT id, min(id) OVER (PARTITION BY """ + _full_lower("name") + """) AS kept FROM hotspots)
SELECT mac_address, coalesce(g.kept, hotspot_id) AS hotspot_id, min(first_seen) AS first_seen,
       max(last_seen) AS last_seen, CAST(coalesce(sum(total_connections), 0) AS BIGINT) AS total_connections,
       CAST(coalesce(sum(total_bytes), 0) AS BIGINT) AS total_bytes, count(*) AS merged_rows
FROM users u LEFT JOIN g ON g.id = u.hotspot_id WHERE hotspot_id IS NOT NULL GROUP BY 1, 2
"""

FOLLOW_LOG_TREE_SQL = _LENIENT_ALIASED + """
, todo AS (""" + INCREMENTAL_LOG_LOAD_SQL + """),
n AS (
  SELECT v.file, count(*) AS lines_new, count(*) FILTER (WHERE status = 'blank') AS blank_lines,
         count(*) FILTER (WHERE status = 'ok' AND reject_reason IS NULL) AS stored
  FROM v JOIN (SELECT DISTINCT file, line_no FROM todo) t ON t.file = v.file AND t.line_no = v.line_no GROUP BY 1)
SELECT l.file, l.directory, l.mtime, l.lines_done, coalesce(lines_new, 0) AS lines_new,
       coalesce(blank_lines, 0) AS blank_lines, coalesce(stored, 0) AS stored,
       coalesce(lines_new - blank_lines - stored, 0) AS quarantined
FROM (SELECT file, any_value(directory) AS directory, max(mtime) AS mtime, max(line_no) AS lines_done
      FROM log_lines GROUP BY file) l LEFT JOIN n ON n.file = l.file
"""

PEAK_CONCURRENT_DEVICES_SQL = """
WITH f AS (SELECT DISTINCT hotspot_id, src_mac, "timestamp" AS t FROM connections WHERE hotspot_id IS NOT NULL),
c AS (SELECT p.hotspot_id, p.t, count(DISTINCT f.src_mac) AS n
      FROM (SELECT DISTINCT hotspot_id, t FROM f) p
      JOIN f ON f.hotspot_id = p.hotspot_id AND f.t <= p.t AND f.t > p.t - INTERVAL 1 HOUR GROUP BY 1, 2),
m AS (SELECT *, CAST(timezone('UTC', t) AS DATE) AS date,
             max(n) OVER (PARTITION BY hotspot_id, CAST(timezone('UTC', t) AS DATE)) AS most FROM c)
SELECT hotspot_id, date, most AS peak_devices, min(t) AS peak_at FROM m WHERE n = most GROUP BY 1, 2, 3
"""

ANSWER_AUTHORITY_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT dst_ip, dst_port, date_trunc('minute', "timestamp") AS requested_at
           FROM connections WHERE dst_port IS NOT NULL)
SELECT r.dst_ip, r.dst_port, r.requested_at, c.src_mac, c.hotspot_id, count(*) AS connections,
       min(c."timestamp") AS first_seen, max(c."timestamp") AS last_seen
FROM r JOIN connections c ON c.dst_ip = r.dst_ip AND c.dst_port = r.dst_port
  AND c."timestamp" BETWEEN r.requested_at - INTERVAL 5 MINUTE AND r.requested_at + INTERVAL 5 MINUTE
GROUP BY ALL
"""

REFRESH_SUMMARIES_AFTER_LOAD_SQL = """
WITH f AS (SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date,
                  coalesce(created_at > TIMESTAMPTZ '2025-06-01 00:00:00+00', false) AS fresh
           FROM connections WHERE hotspot_id IS NOT NULL)
SELECT hotspot_id, date, count(*) FILTER (WHERE NOT fresh) AS prev_connections, count(*) AS total_connections,
       count(DISTINCT src_mac) FILTER (WHERE NOT fresh) AS prev_users, count(DISTINCT src_mac) AS unique_users,
       CAST(coalesce(sum(packet_size) FILTER (WHERE NOT fresh), 0) AS BIGINT) AS prev_bytes,
       CAST(coalesce(sum(packet_size), 0) AS BIGINT) AS total_bytes
FROM f GROUP BY hotspot_id, date HAVING bool_or(fresh)
"""
