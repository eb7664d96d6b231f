"""Reference SQL (DuckDB dialect) stating what the report and lookup jobs return.

Each constant is a self-contained query over tables registered under their
own names (``connections``, ``users``, ``hotspots``...). Timestamps are
instants; ``timezone('UTC', ts)`` gives their UTC wall clock. The tests
compare every job with its SQL.
"""

# Per (UTC date, hotspot) since 2025-05-31 00:00 UTC, no upper bound.
DAILY_CONNECTION_STATS_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS connection_date, hotspot_id,
       count(*) AS connection_count, count(DISTINCT src_mac) AS unique_users,
       CAST(sum(packet_size) AS BIGINT) AS total_bytes
FROM connections
WHERE "timestamp" >= TIMESTAMPTZ '2025-05-31 00:00:00+00'
GROUP BY 1, 2
"""

DAILY_STATS_SQL = """
WITH d AS (""" + DAILY_CONNECTION_STATS_SQL + """)
SELECT connection_date, CAST(sum(connection_count) AS BIGINT) AS total_connections,
       CAST(sum(unique_users) AS BIGINT) AS total_unique_users,
       CAST(sum(total_bytes) AS BIGINT) AS total_bytes
FROM d GROUP BY 1 ORDER BY 1 DESC
"""

GLOBAL_STATISTICS_SQL = """
SELECT (SELECT count(*) FROM hotspots) AS hotspot_count,
       (SELECT count(DISTINCT mac_address) FROM users) AS unique_users,
       (SELECT count(*) FROM connections) AS total_connections,
       (SELECT CAST(coalesce(sum(packet_size), 0) AS BIGINT) FROM connections) AS total_bytes
"""

PROTOCOL_DISTRIBUTION_SQL = """
SELECT protocol, count(*) AS count FROM connections GROUP BY protocol
"""

HOTSPOT_STATISTICS_SQL = """
WITH u AS (SELECT hotspot_id, count(DISTINCT mac_address) AS n FROM users GROUP BY 1),
     c AS (SELECT hotspot_id, count(*) AS n, sum(packet_size) AS b, max("timestamp") AS t
           FROM connections GROUP BY 1)
SELECT h.id, h.name, h.location, CAST(coalesce(u.n, 0) AS BIGINT) AS unique_users,
       CAST(coalesce(c.n, 0) AS BIGINT) AS total_connections,
       CAST(coalesce(c.b, 0) AS BIGINT) AS total_bytes, c.t AS last_activity
FROM hotspots h LEFT JOIN u ON u.hotspot_id = h.id LEFT JOIN c ON c.hotspot_id = h.id
WHERE h.status = 'active'
"""

PERIOD_REPORT_SQL = """
SELECT CAST(date_trunc('week', CAST(timezone('UTC', "timestamp") AS DATE)) AS DATE) AS period_start,
       count(*) AS connections, count(DISTINCT src_mac) AS unique_devices,
       CAST(sum(packet_size) AS BIGINT) AS total_bytes
FROM connections
WHERE CAST(timezone('UTC', "timestamp") AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
GROUP BY 1
"""

PORT_TRAFFIC_SQL = """
SELECT split_part(protocol, ' ', 1) AS protocol_family, dst_port, count(*) AS connections,
       count(DISTINCT src_mac) AS unique_devices, CAST(sum(packet_size) AS BIGINT) AS total_bytes
FROM connections GROUP BY 1, 2
"""

LOCATION_STATISTICS_SQL = """
SELECT h.location, count(DISTINCT c.hotspot_id) AS hotspots, count(*) AS connections,
       count(DISTINCT c.src_mac) AS unique_devices, CAST(sum(c.packet_size) AS BIGINT) AS total_bytes
FROM connections c JOIN hotspots h ON h.id = c.hotspot_id
GROUP BY h.location
"""

DEVICE_USAGE_SQL = """
SELECT src_mac, count(*) AS connections, CAST(sum(packet_size) AS BIGINT) AS total_bytes,
       count(DISTINCT CAST(timezone('UTC', "timestamp") AS DATE)) AS active_days,
       count(DISTINCT hotspot_id) AS hotspot_count, count(DISTINCT dst_ip) AS destination_count,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM connections GROUP BY src_mac
"""

RETENTION_COMPLIANCE_SQL = """
SELECT hotspot_id, min("timestamp") AS oldest, max("timestamp") AS newest,
       count(DISTINCT CAST(timezone('UTC', "timestamp") AS DATE)) AS days_covered,
       CAST(date_diff('day', min(CAST(timezone('UTC', "timestamp") AS DATE)),
                      max(CAST(timezone('UTC', "timestamp") AS DATE))) + 1
            - count(DISTINCT CAST(timezone('UTC', "timestamp") AS DATE)) AS BIGINT) AS days_missing,
       count(*) FILTER (WHERE "timestamp" < TIMESTAMPTZ '2024-02-15 00:00:00+00') AS rows_past_limit
FROM connections WHERE hotspot_id IS NOT NULL GROUP BY hotspot_id
"""

REPLAYED_FACT_GROUPS_SQL = """
SELECT min(id) AS first_id, count(*) AS copies, hotspot_id, "timestamp", src_mac,
       max(created_at) AS last_stored
FROM connections
GROUP BY hotspot_id, "timestamp", src_mac, src_ip, src_port, dst_ip, dst_port, protocol,
         packet_size, connection_state, in_interface, out_interface, raw_line
HAVING count(*) >= 2
"""

ROAMING_DEVICES_PER_DAY_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, src_mac,
       count(DISTINCT hotspot_id) AS hotspot_count, count(*) AS connections,
       arg_min(hotspot_id, ("timestamp", id)) AS first_hotspot_id
FROM connections WHERE hotspot_id IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT hotspot_id) >= 2
"""


def _top_values_sql(column: str) -> str:
    return f"""
WITH c AS (
  SELECT hotspot_id, CAST(timezone('UTC', "timestamp") AS DATE) AS date,
         CAST({column} AS VARCHAR) AS value, count(*) AS count
  FROM connections WHERE hotspot_id IS NOT NULL AND {column} IS NOT NULL GROUP BY 1, 2, 3),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY hotspot_id, date
                 ORDER BY count DESC, value COLLATE "C" ASC) AS INTEGER) AS rank FROM c)
SELECT hotspot_id, date, rank, value, count FROM r WHERE rank <= 5
"""


TOP_PROTOCOLS_PER_DAY_SQL = _top_values_sql("protocol")
TOP_DESTINATIONS_PER_DAY_SQL = _top_values_sql("dst_ip")

MONTHLY_SUMMARIES_SQL = """
SELECT hotspot_id, CAST(year(timezone('UTC', "timestamp")) AS INTEGER) AS year,
       CAST(month(timezone('UTC', "timestamp")) AS INTEGER) AS month,
       count(*) AS total_connections, count(DISTINCT src_mac) AS unique_users,
       CAST(coalesce(sum(packet_size), 0) AS BIGINT) AS total_bytes,
       CAST(floor(count(*) / count(DISTINCT CAST(timezone('UTC', "timestamp") AS DATE))) AS BIGINT)
         AS avg_daily_connections
FROM connections WHERE hotspot_id IS NOT NULL GROUP BY 1, 2, 3
"""

USAGE_TREND_SQL = """
WITH m AS (""" + MONTHLY_SUMMARIES_SQL + """),
p AS (
  SELECT a.*, b.total_connections AS pc, b.unique_users AS pu, b.total_bytes AS pb
  FROM m a LEFT JOIN m b ON b.hotspot_id = a.hotspot_id
   AND b.year * 12 + b.month = a.year * 12 + a.month - 1)
SELECT hotspot_id, year, month, total_connections, pc AS prev_connections,
       CASE WHEN pc <> 0 THEN (total_connections - pc) / pc END AS connections_change,
       CASE WHEN pu <> 0 THEN (unique_users - pu) / pu END AS users_change,
       CASE WHEN pb <> 0 THEN (total_bytes - pb) / pb END AS bytes_change
FROM p
"""

UPSERT_ROAMING_DEVICES_SQL = """
SELECT src_mac AS mac_address, arg_max(hotspot_id, ("timestamp", id)) AS hotspot_id,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       count(*) AS total_connections, CAST(coalesce(sum(packet_size), 0) AS BIGINT) AS total_bytes,
       count(DISTINCT hotspot_id) AS hotspot_count
FROM connections WHERE hotspot_id IS NOT NULL GROUP BY src_mac
"""

STREAM_USER_STATE_SQL = """
SELECT src_mac AS mac_address, hotspot_id, min("timestamp") AS first_seen,
       max("timestamp") AS last_seen, count(*) AS total_connections,
       CAST(coalesce(sum(packet_size), 0) AS BIGINT) AS total_bytes,
       arg_max(src_ip, ("timestamp", id)) AS latest_hotspot_src_ip
FROM connections WHERE hotspot_id IS NOT NULL GROUP BY 1, 2
"""

STREAM_DAILY_CONNECTION_STATS_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS connection_date, hotspot_id,
       count(*) AS connection_count, count(DISTINCT src_mac) AS unique_users,
       CAST(sum(packet_size) AS BIGINT) AS total_bytes
FROM connections GROUP BY 1, 2
"""

RECENT_CONNECTION_STATE_SQL = """
WITH k AS (
  SELECT *, 'connection:' || src_mac || ':' || strftime(timezone('UTC', "timestamp"), '%Y%m%d%H%M%S')
         AS cache_key,
         date_trunc('second', timezone('UTC', "timestamp")) AS sec
  FROM connections WHERE "timestamp" <= TIMESTAMPTZ '2025-06-30 12:00:00+00')
SELECT cache_key, arg_max(id, id) AS id, arg_max(hotspot_id, id) AS hotspot_id,
       arg_max("timestamp", id) AS "timestamp", arg_max(src_ip, id) AS src_ip,
       arg_max(dst_ip, id) AS dst_ip, arg_max(dst_port, id) AS dst_port,
       arg_max(protocol, id) AS protocol, arg_max(packet_size, id) AS packet_size
FROM k WHERE sec BETWEEN TIMESTAMP '2025-06-30 11:00:00' AND TIMESTAMP '2025-06-30 12:00:00'
GROUP BY cache_key
"""

FILTER_CONNECTIONS_SQL = """
SELECT c.id, c.hotspot_id, h.name AS hotspot_name, c."timestamp", c.src_mac, c.src_ip,
       c.src_port, c.dst_ip, c.dst_port, c.protocol, c.packet_size
FROM connections c JOIN hotspots h ON h.id = c.hotspot_id
WHERE c.hotspot_id = 1 AND c."timestamp" >= TIMESTAMPTZ '2025-03-01 00:00:00+00'
  AND c."timestamp" <= TIMESTAMPTZ '2025-03-31 00:00:00+00'
ORDER BY c."timestamp" DESC, c.id DESC LIMIT 100
"""

SEARCH_CONNECTIONS_SQL = """
SELECT c.id, h.name AS hotspot_name, c."timestamp", c.src_mac, c.src_ip, c.dst_ip, c.protocol
FROM connections c JOIN hotspots h ON h.id = c.hotspot_id
WHERE c.src_mac ILIKE '%203.0.113.1_%' OR c.src_ip ILIKE '%203.0.113.1_%'
   OR c.dst_ip ILIKE '%203.0.113.1_%' OR c.protocol ILIKE '%203.0.113.1_%'
   OR h.name ILIKE '%203.0.113.1_%'
ORDER BY c."timestamp" DESC, c.id DESC LIMIT 100
"""

GET_HOTSPOT_SQL = "SELECT * FROM hotspots WHERE id = 42"

USER_ACTIVITY_SQL = """
SELECT u.id, u.mac_address, u.hotspot_id, h.name AS hotspot_name, u.first_seen, u.last_seen,
       u.total_connections, u.total_bytes
FROM users u JOIN hotspots h ON h.id = u.hotspot_id
WHERE u.mac_address = '02:ff:ee:00:00:01'
ORDER BY u.last_seen DESC, u.id DESC
"""

BROWSE_CONNECTIONS_SQL = """
WITH m AS (
  SELECT c.*, h.name AS hotspot_name FROM connections c JOIN hotspots h ON h.id = c.hotspot_id
  WHERE c.hotspot_id = 1 AND split_part(c.protocol, ' ', 1) = 'TCP'
    AND CAST(timezone('UTC', c."timestamp") AS DATE) = DATE '2025-06-15')
SELECT id, "timestamp", hotspot_name, src_mac, src_ip, dst_ip, dst_port, protocol, packet_size,
       CASE WHEN connection_state = 'new' THEN 'new' ELSE 'active' END AS state_label,
       CAST(ceil((SELECT count(*) FROM m) / 50.0) AS BIGINT) AS total_pages
FROM m ORDER BY "timestamp" DESC, id DESC LIMIT 50 OFFSET 0
"""

BROWSE_USERS_SQL = """
WITH m AS (
  SELECT u.*, h.name AS hotspot_name FROM users u JOIN hotspots h ON h.id = u.hotspot_id
  WHERE u.hotspot_id = 1),
p AS (SELECT * FROM m ORDER BY last_seen DESC, id DESC LIMIT 50 OFFSET 0),
l AS (SELECT src_mac, hotspot_id, arg_max(src_ip, ("timestamp", id)) AS ip
      FROM connections WHERE hotspot_id = 1 GROUP BY 1, 2)
SELECT p.id, p.mac_address, p.hotspot_name, p.first_seen, p.last_seen, p.total_connections,
       l.ip AS latest_src_ip,
       coalesce(p.last_seen >= TIMESTAMPTZ '2025-06-29 00:00:00+00'
                AND p.last_seen <= TIMESTAMPTZ '2025-06-30 00:00:00+00', false) AS is_active,
       CAST(ceil((SELECT count(*) FROM m) / 50.0) AS BIGINT) AS total_pages
FROM p LEFT JOIN l ON l.src_mac = p.mac_address AND l.hotspot_id = p.hotspot_id
"""

LEGAL_REPORT_SQL = """
SELECT c.id, c."timestamp", h.name AS hotspot_name, h.location, c.src_mac, c.src_ip, c.src_port,
       c.dst_ip, c.dst_port, c.protocol
FROM connections c JOIN hotspots h ON h.id = c.hotspot_id
WHERE c.src_mac = '02:ff:ee:00:00:01'
  AND CAST(timezone('UTC', c."timestamp") AS DATE) BETWEEN DATE '2025-06-01' AND DATE '2025-06-07'
ORDER BY c."timestamp", c.id
"""

LIST_HOTSPOTS_SQL = """
SELECT id, name, location, ip_range, status, created_at, updated_at FROM hotspots
ORDER BY name COLLATE "C", id
"""

RECENT_CONNECTIONS_SQL = """
SELECT id, hotspot_id, src_ip, src_mac, protocol, "timestamp" FROM connections
ORDER BY "timestamp" DESC, id DESC LIMIT 10
"""

RECENT_USERS_SQL = """
SELECT id, mac_address, hotspot_id, first_seen, last_seen, total_connections FROM users
ORDER BY last_seen DESC, id DESC LIMIT 10
"""

RECENT_ACTIVITY_SQL = """
SELECT c.id, h.name AS hotspot_name, c.src_ip, c.dst_ip, c."timestamp"
FROM connections c JOIN hotspots h ON h.id = c.hotspot_id
ORDER BY c."timestamp" DESC, c.id DESC LIMIT 5
"""

EXPORT_CONNECTIONS_CSV_SQL = """
SELECT c.id, c."timestamp", h.name AS hotspot_name, c.src_mac, c.src_ip, c.src_port, c.dst_ip,
       c.dst_port, c.protocol, c.packet_size, c.connection_state
FROM connections c LEFT JOIN hotspots h ON h.id = c.hotspot_id
WHERE c.hotspot_id = 2
  AND CAST(timezone('UTC', c."timestamp") AS DATE) BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
"""

EXPORT_USERS_CSV_SQL = """
SELECT u.id, u.mac_address, h.name AS hotspot_name, u.first_seen, u.last_seen,
       u.total_connections, u.total_bytes
FROM users u LEFT JOIN hotspots h ON h.id = u.hotspot_id WHERE u.hotspot_id = 2
"""

EXPORT_SEARCH_DOCUMENTS_SQL = """
SELECT c.id, strftime(timezone('UTC', c."timestamp"), '%Y.%m.%d') AS day,
       strftime(timezone('UTC', c."timestamp"), '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN microsecond(c."timestamp") % 1000000 = 0 THEN ''
                 ELSE '.' || lpad(CAST(microsecond(c."timestamp") % 1000000 AS VARCHAR), 6, '0') END
         AS timestamp_text,
       h.name AS hotspot_name, c.in_interface, c.out_interface, c.connection_state, c.src_mac,
       c.protocol, c.src_ip, c.dst_ip, c.packet_size
FROM connections c JOIN hotspots h ON h.id = c.hotspot_id
"""

PARTITION_CONNECTIONS_BY_MONTH_SQL = """
SELECT id, strftime(timezone('UTC', "timestamp"), '%Y_%m') AS month, hotspot_id, "timestamp"
FROM connections
"""

APPLY_RETENTION_SQL = """
SELECT id, "timestamp" FROM connections WHERE "timestamp" >= TIMESTAMPTZ '2024-02-15 00:00:00+00'
"""

CASCADE_DELETE_HOTSPOTS_SQL = """
SELECT 'hotspots' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE id IN (7, 31)) AS rows_removed FROM hotspots
UNION ALL
SELECT 'users', count(*), count(*) FILTER (WHERE hotspot_id IN (7, 31)) FROM users
UNION ALL
SELECT 'connections', count(*), count(*) FILTER (WHERE hotspot_id IN (7, 31)) FROM connections
"""

DISCOVER_HOTSPOTS_SQL = """
SELECT DISTINCT directory AS name FROM log_lines
WHERE directory NOT IN (SELECT name FROM hotspots)
"""

SEED_HOTSPOTS_SQL = """
SELECT id, name, location, ip_range, description, status FROM hotspots
UNION ALL
SELECT (SELECT max(id) FROM hotspots) + row_number() OVER (ORDER BY s.name COLLATE "C"),
       s.name, s.location, s.ip_range, s.description, 'active'
FROM hotspot_seeds s WHERE s.name NOT IN (SELECT name FROM hotspots)
"""

UPSERT_DISCOVERED_HOTSPOTS_SQL = """
WITH d AS (SELECT DISTINCT directory AS name FROM log_lines)
SELECT h.id, h.name, h.location, h.ip_range,
       CASE WHEN d.name IS NOT NULL THEN 'active' ELSE h.status END AS status, h.created_at,
       CASE WHEN d.name IS NOT NULL THEN TIMESTAMPTZ '2025-07-01 00:00:00+00' ELSE h.updated_at END
         AS updated_at, h.description
FROM hotspots h LEFT JOIN d ON d.name = h.name
UNION ALL
SELECT (SELECT max(id) FROM hotspots) + row_number() OVER (ORDER BY d.name COLLATE "C"), d.name,
       d.name, NULL, 'active', TIMESTAMPTZ '2025-07-01 00:00:00+00',
       TIMESTAMPTZ '2025-07-01 00:00:00+00', NULL
FROM d WHERE d.name NOT IN (SELECT name FROM hotspots)
"""

ENRICH_BY_CIDR_SQL = """
WITH ip AS (
  SELECT id, src_ip, string_split(src_ip, '.') AS o FROM connections),
ipn AS (
  SELECT id, src_ip,
         CASE WHEN regexp_full_match(src_ip, '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}')
               AND CAST(o[1] AS BIGINT) <= 255 AND CAST(o[2] AS BIGINT) <= 255
               AND CAST(o[3] AS BIGINT) <= 255 AND CAST(o[4] AS BIGINT) <= 255
              THEN CAST(o[1] AS BIGINT) * 16777216 + CAST(o[2] AS BIGINT) * 65536
                   + CAST(o[3] AS BIGINT) * 256 + CAST(o[4] AS BIGINT) END AS n
  FROM ip),
r AS (
  SELECT range_id, network, location, isp,
         CAST(split_part(network, '/', 2) AS INTEGER) AS p,
         string_split(split_part(network, '/', 1), '.') AS o FROM ip_ranges),
rn AS (
  SELECT range_id, network, location, isp, p,
         CAST(o[1] AS BIGINT) * 16777216 + CAST(o[2] AS BIGINT) * 65536
         + CAST(o[3] AS BIGINT) * 256 + CAST(o[4] AS BIGINT) AS base FROM r),
m AS (
  SELECT ipn.id, rn.*, row_number() OVER (PARTITION BY ipn.id ORDER BY rn.p DESC, rn.range_id) AS k
  FROM ipn JOIN rn ON ipn.n IS NOT NULL
   AND floor(ipn.n / pow(2, 32 - rn.p)) = floor(rn.base / pow(2, 32 - rn.p)))
SELECT ipn.id, ipn.src_ip, m.range_id, m.network, m.location, m.isp
FROM ipn LEFT JOIN m ON m.id = ipn.id AND m.k = 1
"""

STREAM_DASHBOARD_SQL = """
SELECT count(*) AS total_connections, CAST(coalesce(sum(packet_size), 0) AS BIGINT) AS total_bytes,
       count(DISTINCT src_mac) AS unique_devices,
       (SELECT list({'protocol': protocol, 'count': n} ORDER BY n DESC, protocol ASC NULLS LAST)
        FROM (SELECT protocol, count(*) AS n FROM connections GROUP BY protocol)) AS protocol_counts,
       (SELECT list(id ORDER BY "timestamp" DESC, id DESC)
        FROM (SELECT id, "timestamp" FROM connections ORDER BY "timestamp" DESC, id DESC LIMIT 10))
         AS newest_ids
FROM connections
"""


def _top_list_sql(column: str, name: str) -> str:
    return f"""
{name}_c AS (
  SELECT hotspot_id, d, CAST({column} AS VARCHAR) AS value, count(*) AS count FROM f
  WHERE {column} IS NOT NULL GROUP BY 1, 2, 3),
{name}_r AS (
  SELECT *, row_number() OVER (PARTITION BY hotspot_id, d ORDER BY count DESC, value COLLATE "C")
         AS rk FROM {name}_c),
{name} AS (
  SELECT hotspot_id, d, list({{'value': value, 'count': count}} ORDER BY rk) AS lst
  FROM {name}_r WHERE rk <= 5 GROUP BY 1, 2)"""


DAILY_SUMMARIES_SQL = """
WITH f AS (
  SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM connections
  WHERE hotspot_id IS NOT NULL),
base AS (
  SELECT hotspot_id, d, count(*) AS total_connections, count(DISTINCT src_mac) AS unique_users,
         CAST(coalesce(sum(packet_size), 0) AS BIGINT) AS total_bytes
  FROM f GROUP BY 1, 2),""" + _top_list_sql("protocol", "tp") + "," + _top_list_sql("dst_ip", "td") + """
SELECT base.hotspot_id, base.d AS date, total_connections, unique_users, total_bytes,
       coalesce(tp.lst, []) AS top_protocols, coalesce(td.lst, []) AS top_destinations
FROM base LEFT JOIN tp ON tp.hotspot_id = base.hotspot_id AND tp.d = base.d
LEFT JOIN td ON td.hotspot_id = base.hotspot_id AND td.d = base.d
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT hotspot_id, CAST(timezone('UTC', "timestamp") AS DATE) AS date, count(*) AS facts,
       count(*) FILTER (WHERE epoch_us(created_at) - epoch_us("timestamp") > 86400000000)
         AS late_facts,
       CAST(trunc(max((epoch_us(created_at) - epoch_us("timestamp")) / 1000000.0)) AS BIGINT)
         AS max_delay_seconds
FROM connections GROUP BY 1, 2
"""

HOTSPOT_DISPLAY_NAMES_SQL = """
WITH l AS (
  SELECT k, min(display_name) AS label FROM (
    SELECT alias AS k, display_name FROM host_aliases
    UNION ALL SELECT hotspot_name AS k, display_name FROM host_aliases)
  WHERE display_name IS NOT NULL GROUP BY k)
SELECT h.id, h.name, coalesce(l.label, h.name) AS display_name,
       CASE WHEN h.status = 'active' THEN 'active' ELSE 'passive' END AS status_label
FROM hotspots h LEFT JOIN l ON l.k = h.name
ORDER BY h.name COLLATE "C", h.id
"""
