"""Reference SQL (DuckDB dialect) for the jobs over raw log lines.

The grammar is restated here in RE2 syntax, independently of the Spark
expressions, over the ``log_lines`` and ``hotspots`` tables. Year 2025, UTC.
"""

# Unicode whitespace (as Python's str.isspace() defines it) and word characters.
_WS = r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NWS = r"[^\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NWSC = r"[^\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000},]"


def _grammar(lenient: bool) -> str:
    out_value = "([^,]+)" if lenient else f"({_NWSC}+)"
    comma = ",?" if lenient else ","
    return (
        rf"^([\pL\pN_]{{3}}){_WS}+([0-9]{{1,2}}){_WS}+([0-9]{{2}}):([0-9]{{2}}):([0-9]{{2}}){_WS}+"
        rf"({_NWS}+){_WS}+srcnat:{_WS}+in:({_NWS}+){_WS}+out:{out_value},?{_WS}+"
        rf"connection-state:({_NWSC}+),?{_WS}+src-mac{_WS}+({_NWSC}+),?{_WS}+"
        rf"proto{_WS}+([^,]+){comma}{_WS}+([^,]+){comma}{_WS}+len{_WS}+([0-9]+)"
    )


_EP = r"([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+):([0-9]+)->([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+):([0-9]+)"
_NAMES = "['mon','day','hh','mi','ss','host','in_if','out_if','state','mac','proto','ep','len']"


def _full_lower(expr: str) -> str:
    """Unicode full lower-casing: DuckDB folds U+0130 to a plain ``i``, while the
    full mapping gives ``i`` plus U+0307 COMBINING DOT ABOVE."""
    return f"lower(replace({expr}, '\u0130', 'i\u0307'))"


def _sql_str(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def parse_stage_sql(lenient: bool = False) -> str:
    """Every line with ``raw_line``, ``status`` and the typed fields (a CTE body)."""
    g = _sql_str(_grammar(lenient))
    return f"""
WITH s AS (
  SELECT *, regexp_replace(line, {_sql_str('^' + _WS + '+|' + _WS + '+$')}, '', 'g') AS raw_line
  FROM log_lines),
m AS (
  SELECT *, regexp_matches(raw_line, {g}) AS matched,
         regexp_extract(raw_line, {g}, {_NAMES}) AS g FROM s),
t AS (
  SELECT *,
    CASE WHEN matched THEN
      CASE WHEN list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                              lower(g.mon)) > 0
            AND try_cast(g.ss AS INTEGER) < 60
      THEN try_cast(printf('2025-%02d-%02d %s:%s:%s',
             list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                           lower(g.mon)), try_cast(g.day AS INTEGER), g.hh, g.mi, g.ss) AS TIMESTAMP)
      END END AS ts_naive,
    regexp_matches(g.ep, {_sql_str(_EP)}) AS ep_matched,
    regexp_extract(g.ep, {_sql_str(_EP)}, ['sip','sport','dip','dport']) AS e
  FROM m),
p AS (
  SELECT *,
    CASE WHEN raw_line = '' THEN 'blank' WHEN NOT matched THEN 'format'
         WHEN ts_naive IS NULL THEN 'timestamp' WHEN NOT ep_matched THEN 'endpoints'
         ELSE 'ok' END AS status
  FROM t),
parsed AS (
  SELECT file, line_no, line, raw_line, status,
    CASE WHEN status = 'ok' THEN timezone('UTC', ts_naive) END AS "timestamp",
    CASE WHEN status = 'ok' THEN g.host END AS hotspot_name,
    CASE WHEN status = 'ok' THEN g.in_if END AS in_interface,
    CASE WHEN status = 'ok' THEN g.out_if END AS out_interface,
    CASE WHEN status = 'ok' THEN g.state END AS connection_state,
    CASE WHEN status = 'ok' THEN g.mac END AS src_mac,
    CASE WHEN status = 'ok' THEN g.proto END AS protocol,
    CASE WHEN status = 'ok' THEN e.sip END AS src_ip,
    CASE WHEN status = 'ok' THEN try_cast(e.sport AS INTEGER) END AS src_port,
    CASE WHEN status = 'ok' THEN e.dip END AS dst_ip,
    CASE WHEN status = 'ok' THEN try_cast(e.dport AS INTEGER) END AS dst_port,
    CASE WHEN status = 'ok' THEN try_cast(g.len AS INTEGER) END AS packet_size
  FROM p),
v AS (
  SELECT *,
    CASE WHEN status <> 'ok' THEN NULL
         WHEN src_port IS NULL OR dst_port IS NULL OR packet_size IS NULL THEN 'overflow'
         WHEN list_bool_or(list_transform(string_split(src_ip, '.') || string_split(dst_ip, '.'),
                            lambda x: coalesce(try_cast(x AS BIGINT) > 255, true))) THEN 'invalid_ip'
         WHEN length(src_mac) > 17 OR length(protocol) > 10 OR length(connection_state) > 50
           OR length(in_interface) > 100 OR length(out_interface) > 100
           OR length(hotspot_name) > 255 THEN 'too_long'
    END AS reject_reason
  FROM parsed)
"""


_PARSED = ("file, line_no, \"timestamp\", hotspot_name, in_interface, out_interface, "
           "connection_state, src_mac, protocol, src_ip, src_port, dst_ip, dst_port, packet_size")

PARSE_CONNECTIONS_STRICT_SQL = parse_stage_sql() + f"""
SELECT {_PARSED}, raw_line FROM v WHERE status = 'ok'
"""

REJECTED_LINES_SQL = parse_stage_sql() + """
SELECT file, line_no, line, status AS reason FROM v
WHERE status IN ('format', 'timestamp', 'endpoints')
"""

VALIDATE_CONNECTIONS_SQL = parse_stage_sql() + """
SELECT file, line_no, reject_reason FROM v WHERE reject_reason IS NOT NULL
"""

PREVIEW_PARSE_SQL = parse_stage_sql() + """
SELECT file, line_no,
       CASE WHEN status = 'blank' THEN NULL ELSE status = 'ok' END AS parsed,
       "timestamp", hotspot_name, src_mac, protocol, src_ip, dst_ip, packet_size
FROM v WHERE line_no <= 10
"""

INGEST_AUDIT_SQL = parse_stage_sql() + """
, a AS (
  SELECT file, count(*) AS lines_read,
         count(*) FILTER (WHERE status = 'blank') AS blank_lines,
         count(*) FILTER (WHERE status = 'ok' AND reject_reason IS NULL) AS stored,
         count(*) FILTER (WHERE status = 'format') AS format_rejects,
         count(*) FILTER (WHERE status = 'timestamp') AS timestamp_rejects,
         count(*) FILTER (WHERE status = 'endpoints') AS endpoint_rejects,
         count(*) FILTER (WHERE reject_reason IS NOT NULL) AS refused_rows
  FROM v GROUP BY file)
SELECT file, lines_read, blank_lines, stored, lines_read - blank_lines - stored AS rejected,
       format_rejects, timestamp_rejects, endpoint_rejects, refused_rows,
       CASE WHEN lines_read - blank_lines - stored = 0 THEN 'INFO' ELSE 'WARNING' END AS level
FROM a
"""

RAW_LINES_TO_DAILY_STATS_SQL = parse_stage_sql() + """
, d AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS connection_date, hotspot_name,
         count(*) AS n, count(DISTINCT src_mac) AS u, sum(packet_size) AS b
  FROM v WHERE status = 'ok' AND reject_reason IS NULL
    AND "timestamp" >= TIMESTAMPTZ '2025-05-31 00:00:00+00'
  GROUP BY 1, 2)
SELECT connection_date, CAST(sum(n) AS BIGINT) AS total_connections,
       CAST(sum(u) AS BIGINT) AS total_unique_users, CAST(sum(b) AS BIGINT) AS total_bytes
FROM d GROUP BY 1
"""

UNREGISTERED_HOST_TRAFFIC_SQL = parse_stage_sql() + """
, u AS (
  SELECT hotspot_name AS host, count(*) AS lines, count(DISTINCT src_mac) AS devices,
         min("timestamp") AS first_seen, max("timestamp") AS last_seen
  FROM v WHERE status = 'ok' AND hotspot_name NOT IN (SELECT name FROM hotspots)
  GROUP BY 1)
SELECT u.*, (SELECT min(id) FROM hotspots h WHERE """ + _full_lower("h.name") + """ = """ + _full_lower("u.host") + """) AS case_match_id
FROM u
"""

RESOLVE_HOTSPOT_IDS_SQL = parse_stage_sql() + """
, k AS (SELECT """ + _full_lower("name") + """ AS key, min(id) AS hotspot_id FROM hotspots GROUP BY 1)
SELECT v.file, v.line_no, v.hotspot_name, k.hotspot_id
FROM v JOIN k ON k.key = """ + _full_lower("v.hotspot_name") + """ WHERE v.status = 'ok'
"""

_NEW_IDS = """
, acc AS (SELECT * FROM v WHERE status = 'ok' AND reject_reason IS NULL),
newh AS (
  SELECT hotspot_name AS name, min("timestamp") AS created_at FROM acc
  WHERE hotspot_name NOT IN (SELECT name FROM hotspots) GROUP BY 1),
ids AS (
  SELECT name, (SELECT max(id) FROM hotspots) + row_number() OVER (ORDER BY name COLLATE "C") AS id,
         created_at FROM newh)
"""

REGISTER_HOTSPOTS_SQL = parse_stage_sql() + _NEW_IDS + """
SELECT id, name, location, ip_range, status, created_at FROM hotspots
UNION ALL
SELECT id, name, NULL, NULL, 'active', created_at FROM ids
"""

INGEST_LOG_BATCH_SQL = parse_stage_sql() + _NEW_IDS + """
SELECT acc.file, acc.line_no, coalesce(h.id, ids.id) AS hotspot_id, acc.hotspot_name,
       acc."timestamp", acc.in_interface, acc.out_interface, acc.connection_state, acc.src_mac,
       acc.protocol, acc.src_ip, acc.src_port, acc.dst_ip, acc.dst_port, acc.packet_size,
       acc.raw_line
FROM acc LEFT JOIN hotspots h ON h.name = acc.hotspot_name
LEFT JOIN ids ON ids.name = acc.hotspot_name
"""

STREAM_SEARCH_EXPORT_SQL = parse_stage_sql() + """
SELECT file, line_no, strftime(timezone('UTC', "timestamp"), '%Y.%m.%d') AS day,
       strftime(timezone('UTC', "timestamp"), '%Y-%m-%dT%H:%M:%S') AS timestamp_text,
       hotspot_name, in_interface, out_interface, connection_state, src_mac, protocol, src_ip,
       dst_ip, packet_size
FROM v WHERE status = 'ok' AND reject_reason IS NULL
"""

_LENIENT_ALIASED = parse_stage_sql(lenient=True) + """
, al AS (SELECT """ + _full_lower("alias") + """ AS k, arg_min(hotspot_name, alias) AS canonical
         FROM host_aliases GROUP BY 1),
lv AS (
  SELECT v.* REPLACE (coalesce(al.canonical, v.hotspot_name) AS hotspot_name)
  FROM v LEFT JOIN al ON al.k = """ + _full_lower("v.hotspot_name") + """ WHERE v.status = 'ok')
"""

PARSE_CONNECTIONS_LENIENT_SQL = _LENIENT_ALIASED + f"""
SELECT {_PARSED} FROM lv
"""

LOG_FILE_INVENTORY_SQL = """
WITH f AS (
  SELECT directory, file, max(mtime) AS mtime, arg_max(line, line_no) AS last_line
  FROM log_lines GROUP BY 1, 2)
SELECT directory, count(*) AS file_count, arg_max(file, (mtime, file)) AS newest_file,
       max(mtime) AS newest_mtime, substring(arg_max(last_line, (mtime, file)), 1, 100) AS last_line_head
FROM f GROUP BY directory
"""

INCREMENTAL_LOG_LOAD_SQL = """
WITH led AS (SELECT DISTINCT directory, file AS name, mtime AS l_mtime, lines_done FROM file_ledger),
st AS (
  SELECT file, any_value(directory) AS directory, max(mtime) AS mtime, max(line_no) AS line_count,
         regexp_extract(file, '[^/]*$') AS name
  FROM log_lines GROUP BY file),
plan AS (
  SELECT st.file,
         CASE WHEN led.lines_done IS NULL THEN 0
              WHEN led.l_mtime = st.mtime THEN NULL
              WHEN st.line_count < led.lines_done THEN 0
              ELSE led.lines_done END AS after
  FROM st LEFT JOIN led ON led.directory = st.directory AND led.name = st.name)
SELECT l.file, l.line_no, l.line FROM log_lines l JOIN plan p ON p.file = l.file
WHERE p.after IS NOT NULL AND l.line_no > p.after
"""

# Streaming loader: tolerant parse, aliases, directories upserted as hotspots
# first (new ones numbered after the stored maximum in name order), then hosts
# still unknown numbered after those.
STREAM_INGEST_LOGS_SQL = _LENIENT_ALIASED + """
, acc AS (SELECT * FROM lv WHERE reject_reason IS NULL),
dirs AS (
  SELECT name, (SELECT max(id) FROM hotspots) + row_number() OVER (ORDER BY name COLLATE "C") AS id
  FROM (SELECT DISTINCT directory AS name FROM log_lines
        WHERE directory NOT IN (SELECT name FROM hotspots))),
known AS (SELECT name, id FROM hotspots UNION ALL SELECT name, id FROM dirs),
hosts AS (
  SELECT name, (SELECT max(id) FROM known) + row_number() OVER (ORDER BY name COLLATE "C") AS id
  FROM (SELECT DISTINCT hotspot_name AS name FROM acc
        WHERE hotspot_name NOT IN (SELECT name FROM known))),
ids AS (SELECT * FROM known UNION ALL SELECT * FROM hosts)
SELECT acc.file, acc.line_no, ids.id AS hotspot_id, acc.hotspot_name, acc."timestamp",
       acc.in_interface, acc.out_interface, acc.connection_state, acc.src_mac, acc.protocol,
       acc.src_ip, acc.src_port, acc.dst_ip, acc.dst_port, acc.packet_size
FROM acc LEFT JOIN ids ON ids.name = acc.hotspot_name
"""
