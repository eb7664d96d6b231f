"""Parsing firewall ``srcnat`` syslog lines into typed connection fields.

A line looks like::

    Mar 14 09:26:53 cafe.example.net srcnat: in:lan1 out:wan0, connection-state:new
    src-mac 02:00:00:00:00:2a, proto TCP (SYN), 10.1.0.42:50123->203.0.113.7:443, len 60

(on one line). Two grammars exist: the strict one of the batch loader and the
tolerant one of the directory-polling loader. Both are evaluated as one narrow
Spark stage: each line is matched once, the match groups are spliced into a
single string and split, so a line costs two regular-expression runs however
many fields it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.network import octet_over_255
from ..functions.text import NOT_WS, NOT_WS_COMMA, WORD, WS, is_blank, strip_ws
from ..functions.time import syslog_timestamp

# Separator used to splice match groups; lines containing it take the slower
# per-group extraction path, so it can never corrupt a field.
_SEP = "\u0001"

# White space, then a value that may hold white space: it starts at a visible
# character, or is the last blank before the comma.
_BLANKS = f"(?:{WS}++(?!,)|{WS}+(?={WS},))"


def _grammar(lenient: bool) -> str:
    """The line grammar as a Java regular expression.

    Quantifiers that can never usefully give characters back are possessive,
    so a long junk line fails in linear time. The tolerant grammar has to try
    several ends of the out, protocol and endpoints values, and only does so if a length
    stands where one of these ends could be.
    """
    head = (
        f"^({WORD}{{3}}){WS}++([0-9]{{1,2}}){WS}++([0-9]{{2}}):([0-9]{{2}}):([0-9]{{2}}){WS}++"
        f"({NOT_WS}++){WS}++srcnat:{WS}++in:({NOT_WS}++){WS}++"
    )
    out = f"out:([^,]+),?{WS}+" if lenient else f"out:({NOT_WS_COMMA}++),?{WS}++"
    state_mac = (
        f"connection-state:({NOT_WS_COMMA}++),?{WS}++"
        f"src-mac{WS}++({NOT_WS_COMMA}++),?{WS}++"
    )
    if lenient:
        length_ahead = f"(?=(?:[^,]++,{WS}++)?[^,]*(?:,{WS}+|{WS})len{WS}++[0-9])"
        tail = f"proto{length_ahead}{WS}+([^,]+),?{WS}+([^,]+),?{WS}+len{WS}++([0-9]++)"
    else:
        tail = f"proto{_BLANKS}([^,]++),{_BLANKS}([^,]++),{WS}++len{WS}++([0-9]++)"
    return head + out + state_mac + tail


# Strict grammar: out value without whitespace or comma; commas after the
# protocol and the endpoints are required.
STRICT_PATTERN = _grammar(lenient=False)
# Tolerant grammar: the out value may hold spaces, and the commas after the
# protocol and the endpoints are optional.
LENIENT_PATTERN = _grammar(lenient=True)
_GROUPS = ["mon", "day", "hh", "mi", "ss", "host", "in_interface", "out_interface",
           "connection_state", "src_mac", "protocol", "endpoints", "len_digits"]

# The first ``a.b.c.d:port->a.b.c.d:port`` inside the endpoints value.
ENDPOINT_PATTERN = (
    r"([0-9]++\.[0-9]++\.[0-9]++\.[0-9]++):([0-9]++)->([0-9]++\.[0-9]++\.[0-9]++\.[0-9]++):([0-9]++)"
)
_EP_GROUPS = ["src_ip", "src_port_digits", "dst_ip", "dst_port_digits"]

PARSED_COLUMNS = ["file", "line_no", "timestamp", "hotspot_name", "in_interface",
                  "out_interface", "connection_state", "src_mac", "protocol", "src_ip",
                  "src_port", "dst_ip", "dst_port", "packet_size", "raw_line"]

# Column length limits of the connection fact table, in characters.
LENGTH_LIMITS = [("src_mac", 17), ("protocol", 10), ("connection_state", 50),
                 ("in_interface", 100), ("out_interface", 100), ("hotspot_name", 255)]

REJECT_REASONS = ["format", "timestamp", "endpoints"]


def _group_array(df: DataFrame, text: str, pattern: str, n: int, search: bool,
                 out: str) -> DataFrame:
    """Add column ``out``: the ``n`` match groups of ``pattern`` in column ``text``
    as an array, or null when it does not match.

    The groups are spliced into one string joined by ``_SEP`` with a single
    ``regexp_replace`` and split again; a text that already contains ``_SEP``
    falls back to one ``regexp_extract`` per group. The spliced text is its own
    projected column, so Catalyst evaluates the expensive match once per row.
    """
    col = F.col(text)
    replacement = _SEP.join(f"${i}" for i in range(1, n + 1))
    whole = ("(?s)^.*?" if search else "(?s)") + pattern + ".*"
    has_sep = F.instr(col, _SEP) > 0
    spl = f"{out}_spliced"
    df = df.withColumn(spl, F.when(~has_sep, F.regexp_replace(col, whole, replacement)))
    slow = F.when(col.rlike(pattern),
                  F.array(*[F.regexp_extract(col, pattern, i) for i in range(1, n + 1)]))
    fast = F.when(F.instr(F.col(spl), _SEP) > 0, F.split(F.col(spl), _SEP, -1))
    return df.withColumn(out, F.when(has_sep, slow).otherwise(fast)).drop(spl)


def with_raw_line(lines: DataFrame) -> DataFrame:
    """Add ``raw_line``: the line without outer whitespace, empty for a null one."""
    return lines.withColumn("raw_line", strip_ws(F.coalesce(F.col("line"), F.lit(""))))


def parse_stage(lines: DataFrame, year, lenient: bool = False) -> DataFrame:
    """Every input line with its parse outcome.

    ``year`` is the year of the stamps, or a reference date from which each
    stamp's year is inferred (see ``syslog_timestamp``).

    Adds ``raw_line`` (the line without outer whitespace), ``parse_status``
    (``blank``, ``format``, ``timestamp``, ``endpoints`` or ``ok``) and the
    typed fields, which are null unless the status is ``ok``. Numbers beyond
    signed 32 bits become null.
    """
    pattern = LENIENT_PATTERN if lenient else STRICT_PATTERN
    staged = with_raw_line(lines)
    staged = _group_array(staged, "raw_line", pattern, len(_GROUPS), False, "_g")
    g = {k: F.get(F.col("_g"), i) for i, k in enumerate(_GROUPS)}
    staged = staged.withColumn("_endpoints", g["endpoints"])
    staged = _group_array(staged, "_endpoints", ENDPOINT_PATTERN, len(_EP_GROUPS), True, "_e")
    e = {k: F.get(F.col("_e"), i) for i, k in enumerate(_EP_GROUPS)}
    ts = syslog_timestamp(g["mon"], g["day"], g["hh"], g["mi"], g["ss"], year)
    staged = staged.withColumn("_ts", ts)
    text = F.col("raw_line")
    status = (F.when(is_blank(text), "blank")
              .when(F.col("_g").isNull(), "format")
              .when(F.col("_ts").isNull(), "timestamp")
              .when(F.col("_e").isNull(), "endpoints")
              .otherwise("ok"))
    ok = status == "ok"

    def keep(c: Column) -> Column:
        return F.when(ok, c)

    fields = F.struct(
        status.alias("parse_status"),
        keep(F.col("_ts")).alias("timestamp"),
        keep(g["host"]).alias("hotspot_name"),
        keep(g["in_interface"]).alias("in_interface"),
        keep(g["out_interface"]).alias("out_interface"),
        keep(g["connection_state"]).alias("connection_state"),
        keep(g["src_mac"]).alias("src_mac"),
        keep(g["protocol"]).alias("protocol"),
        keep(e["src_ip"]).alias("src_ip"),
        keep(e["src_port_digits"].try_cast("int")).alias("src_port"),
        keep(e["dst_ip"]).alias("dst_ip"),
        keep(e["dst_port_digits"].try_cast("int")).alias("dst_port"),
        keep(g["len_digits"].try_cast("int")).alias("packet_size"),
    )
    # The fields leave through a one-row generator: filters on the parse
    # outcome then stay above it instead of being pushed down with the
    # matching expressions copied into them, so each line is matched once.
    return staged.select(*lines.columns, "raw_line", F.inline(F.array(fields)))


def parse_connections(lines: DataFrame, year: int, lenient: bool = False) -> DataFrame:
    """The lines that parse, as typed connection fields (``PARSED_COLUMNS``)."""
    return parse_stage(lines, year, lenient).where(F.col("parse_status") == "ok").select(
        *PARSED_COLUMNS)


def canonical_host(parsed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace ``hotspot_name`` by the stored name its alias stands for.

    An alias matches when both spellings are equal after Unicode lower-casing;
    hosts without an alias keep their logged spelling. When two aliases fold to
    the same text the one with the smallest alias wins.
    """
    folded = (aliases.where(F.col("alias").isNotNull())
              .groupBy(F.lower("alias").alias("_alias_key"))
              .agg(F.min_by("hotspot_name", "alias").alias("_canonical")))
    folded = folded
    joined = parsed.join(folded, F.lower(parsed["hotspot_name"]) == folded["_alias_key"], "left")
    return joined.withColumn(
        "hotspot_name", F.coalesce(F.col("_canonical"), F.col("hotspot_name"))
    ).drop("_alias_key", "_canonical")


def parse_connections_lenient(lines: DataFrame, aliases: DataFrame, year: int) -> DataFrame:
    """Tolerant parse with host spellings mapped to stored hotspot names."""
    parsed = parse_connections(lines, year, lenient=True)
    return canonical_host(parsed, aliases)


def rejected_lines(lines: DataFrame, year: int) -> DataFrame:
    """Non-blank lines the strict grammar cannot read, with the first failing reason.

    ``line`` is returned as stored (not stripped).
    """
    return (parse_stage(lines, year)
            .where(F.col("parse_status").isin(REJECT_REASONS))
            .select("file", "line_no", "line", F.col("parse_status").alias("reason")))


def reject_reason(parsed: DataFrame) -> Column:
    """Why the fact table would refuse a parsed row, or null when it accepts it.

    Checked in order: ``overflow`` (a port or the length beyond signed 32 bits,
    which parsing turned into null), ``invalid_ip`` (an octet above 255) and
    ``too_long`` (a text longer than its column). Ports are not range-checked.
    """
    overflow = (F.col("src_port").isNull() | F.col("dst_port").isNull()
                | F.col("packet_size").isNull())
    invalid_ip = octet_over_255("src_ip") | octet_over_255("dst_ip")
    too_long = F.lit(False)
    for name, limit in LENGTH_LIMITS:
        too_long = too_long | F.coalesce(F.length(name) > limit, F.lit(False))
    return (F.when(overflow, "overflow").when(invalid_ip, "invalid_ip")
            .when(too_long, "too_long"))


def validate_connections(parsed: DataFrame) -> DataFrame:
    """The parsed rows with a ``reject_reason`` column (null for accepted rows)."""
    return parsed.withColumn("reject_reason", reject_reason(parsed))


def refused_lines(parsed: DataFrame) -> DataFrame:
    """Only the refused rows: ``file``, ``line_no``, ``reject_reason``."""
    return (validate_connections(parsed).where(F.col("reject_reason").isNotNull())
            .select("file", "line_no", "reject_reason"))


def accepted_connections(lines: DataFrame, year: int, lenient: bool = False) -> DataFrame:
    """Parsed lines that the fact table accepts."""
    parsed = parse_connections(lines, year, lenient)
    return parsed.where(reject_reason(parsed).isNull())


def preview_parse(lines: DataFrame, year: int, n: int = 10) -> DataFrame:
    """Dry run over the first ``n`` physical lines of each file; writes nothing.

    ``parsed`` is null for blank lines, else whether the strict grammar reads it.
    """
    staged = parse_stage(lines.where(F.col("line_no") <= n), year)
    status = F.col("parse_status")
    return staged.select(
        "file", "line_no",
        F.when(status == "blank", F.lit(None).cast("boolean"))
        .otherwise(status == "ok").alias("parsed"),
        "timestamp", "hotspot_name", "src_mac", "protocol", "src_ip", "dst_ip", "packet_size")


def ingest_audit(lines: DataFrame, year: int) -> DataFrame:
    """Per file: lines read, blank, stored, rejected and the reasons, with a level.

    ``lines_read = blank_lines + stored + rejected``. Counting is one partial
    aggregation per file, so a very large file does not gather in one task.
    """
    return audit_staged(parse_stage(lines, year))


def audit_staged(staged: DataFrame) -> DataFrame:
    """``ingest_audit`` of lines that are parsed already."""
    refused = F.when(F.col("parse_status") == "ok", reject_reason(staged))
    status = F.col("parse_status")
    counts = staged.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(status == "blank").alias("blank_lines"),
        F.count_if((status == "ok") & refused.isNull()).alias("stored"),
        F.count_if(status == "format").alias("format_rejects"),
        F.count_if(status == "timestamp").alias("timestamp_rejects"),
        F.count_if(status == "endpoints").alias("endpoint_rejects"),
        F.count_if(refused.isNotNull()).alias("refused_rows"),
    )
    rejected = (F.col("lines_read") - F.col("blank_lines") - F.col("stored"))
    return counts.select(
        "file", "lines_read", "blank_lines", "stored", rejected.alias("rejected"),
        "format_rejects", "timestamp_rejects", "endpoint_rejects", "refused_rows",
        F.when(rejected == 0, "INFO").otherwise("WARNING").alias("level"))


def audit_log_rows(audit: DataFrame, created_at: Column, source: str = "ingest") -> DataFrame:
    """Audit rows for the system log table, with the counts as a JSON ``details``."""
    detail_cols = [c for c in audit.columns if c not in ("level",)]
    return audit.select(
        F.col("level"),
        F.concat(F.lit("loaded "), F.col("file")).alias("message"),
        F.lit(source).alias("source"),
        F.to_json(F.struct(*detail_cols)).alias("details"),
        created_at.alias("created_at"),
    )
