"""Structured Streaming jobs over connection facts and log lines.

Every job keeps a durable checkpoint, so a restart resumes exactly where the
last committed micro-batch ended. Outputs that ``foreachBatch`` maintains are
written per epoch and rebuilt from the state *before* that epoch, so a
micro-batch replayed after a failure produces the same files again instead
of adding twice. No job drops facts for lateness except the one-hour cache,
whose watermark is its expiry rule.
"""

from __future__ import annotations

import datetime as dt
import json
import zlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.time import compact_text, second_floor, ts_lit, utc_date
from ..operators import parsing as P
from ..session import written
from ..sources import store as S
from ..sources.growing_logs import growing_log_stream, number_new_lines

DEFAULT_TRIGGER = "30 seconds"


def _start(df: DataFrame, checkpoint: str, trigger: str | None, mode: str, batch_fn=None,
           **sink) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger is None else w.trigger(processingTime=trigger)
    if batch_fn is not None:
        return w.foreachBatch(batch_fn).start()
    fmt = sink.pop("format")
    path = sink.pop("path")
    parts = sink.pop("partitionBy", None)
    w = w.format(fmt)
    if parts:
        w = w.partitionBy(*parts)
    return w.start(path)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, off the JVM heap) unless the
    session already names a provider other than the in-memory default.

    Device state grows with the number of devices and never expires, so it
    must not live on the executor heap. The provider is fixed in a query's
    checkpoint at its first run.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def _versions_before(spark: SparkSession, path: str, epoch: int) -> int | None:
    older = [int(d.split("=", 1)[1]) for d in S.list_dirs(spark, path)
             if d.startswith("epoch=") and int(d.split("=", 1)[1]) < epoch]
    return max(older) if older else None


def _read_epoch(spark: SparkSession, path: str, epoch: int | None) -> DataFrame | None:
    if epoch is None:
        return None
    return spark.read.parquet(f"{path}/epoch={epoch}")


def latest_epoch_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest per-epoch version written under ``path``."""
    return _read_epoch(spark, path, _versions_before(spark, path, 1 << 62))


# --- per-device state -------------------------------------------------------

def user_state_updates(conns: DataFrame) -> DataFrame:
    """Streaming aggregate per (MAC, hotspot): first/last seen, facts, bytes and
    the source address of the latest fact. No watermark: state never expires,
    and late facts still update it."""
    return (conns.where(F.col("hotspot_id").isNotNull())
            .groupBy(F.col("src_mac").alias("mac_address"), "hotspot_id")
            .agg(F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
                 F.count(F.lit(1)).alias("total_connections"),
                 F.coalesce(F.sum("packet_size"), F.lit(0)).cast("long").alias("total_bytes"),
                 F.max_by("src_ip", F.struct("timestamp", "id")).alias("latest_hotspot_src_ip")))


#: Epochs of one level that are merged into one folder of the next.
EPOCHS_PER_LEVEL = 8


def _newest_rows(spark: SparkSession, folders: list[str], keys: list[str]) -> DataFrame:
    """The last version of each key; later folders hold later versions."""
    parts = [spark.read.parquet(folder).withColumn("_version", F.lit(place)) for place, folder in enumerate(folders)]
    rows = reduce(DataFrame.unionByName, parts)
    columns = [name for name in rows.columns if name != "_version"]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), "_version").alias("_row")).select("_row.*")


def _write_changes(spark: SparkSession, out: str, epoch: int, updates: DataFrame, keys: list[str]) -> None:
    """Write the keys that an epoch changed, not the whole table.

    Every EPOCHS_PER_LEVEL epochs, their folders are merged into one of the next level, and so
    on, so each row is written once per level. A replayed epoch writes the same folders again.
    """
    updates.write.mode("overwrite").parquet(f"{out}/level=0/epoch={epoch}")
    level, width = 0, 1
    while (epoch + 1) % (width * EPOCHS_PER_LEVEL) == 0:
        folders = [f"{out}/level={level}/epoch={epoch - back * width}" for back in reversed(range(EPOCHS_PER_LEVEL))]
        level, width = level + 1, width * EPOCHS_PER_LEVEL
        _newest_rows(spark, folders, keys).write.mode("overwrite").parquet(f"{out}/level={level}/epoch={epoch}")


def user_state_table(spark: SparkSession, out: str) -> DataFrame | None:
    """The device state that ``start_user_state`` keeps in ``out``; None before its first epoch."""
    epochs = [int(name.split("=")[1]) for name in S.list_dirs(spark, f"{out}/level=0")]
    end, folders = max(epochs, default=-1) + 1, []
    while end:
        level, width = 0, 1
        while end % (width * EPOCHS_PER_LEVEL) == 0:
            level, width = level + 1, width * EPOCHS_PER_LEVEL
        folders.append(f"{out}/level={level}/epoch={end - 1}")
        end -= width
    return _newest_rows(spark, folders[::-1], ["mac_address", "hotspot_id"]) if folders else None


def start_user_state(conns: DataFrame, out: str, checkpoint: str,
                     trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Keep per-device state current in ``out``; ``user_state_table`` reads it.

    Update mode emits only the keys a micro-batch changed, with their full
    state, so re-applying a batch is harmless; the state store (RocksDB)
    holds every key for as long as the query runs.
    """
    spark = conns.sparkSession
    use_rocksdb_state(spark)

    def merge(batch: DataFrame, epoch: int) -> None:
        _write_changes(spark, out, epoch, batch, ["mac_address", "hotspot_id"])

    return _start(user_state_updates(conns), checkpoint, trigger, "update", merge)


# --- one-hour cache -----------------------------------------------------------

CACHE_FIELDS = ["id", "hotspot_id", "timestamp", "src_ip", "dst_ip", "dst_port", "protocol",
                "packet_size"]


def cache_entries(conns: DataFrame, ttl: str = "1 hour") -> DataFrame:
    """Streaming aggregate: the fact with the greatest id per ``(MAC, second)``.

    The watermark on the second expires a key's state once event time has
    moved ``ttl`` past it.
    """
    keyed = conns.select(
        *CACHE_FIELDS, "src_mac",
        second_floor("timestamp").alias("second"))
    keyed = keyed.withColumn("cache_key", F.concat(
        F.lit("connection:"), F.col("src_mac"), F.lit(":"), compact_text("second")))
    # One second more, so that a fact exactly on the limit still counts.
    return (keyed.withWatermark("second", f"{_ttl_seconds(ttl) + 1} seconds")
            .groupBy("cache_key", "second")
            .agg(F.max_by(F.struct(*CACHE_FIELDS), "id").alias("r"))
            .select("cache_key", "second", *[F.col(f"r.{c}").alias(c) for c in CACHE_FIELDS]))


def start_connection_cache(conns: DataFrame, out: str, checkpoint: str, ttl: str = "1 hour",
                           trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Maintain the cache table in ``out``: updated keys replace their rows, and
    rows older than ``ttl`` before the newest second seen are expired."""
    spark = conns.sparkSession
    use_rocksdb_state(spark)
    ttl_seconds = _ttl_seconds(ttl)

    def merge(batch: DataFrame, epoch: int) -> None:
        prev = _read_epoch(spark, out, _versions_before(spark, out, epoch))
        merged = batch if prev is None else prev.join(
            batch.select("cache_key"), "cache_key", "left_anti").unionByName(batch)
        newest = merged.agg(F.max("second")).first()[0]
        if newest is not None:
            merged = merged.where(F.col("second") >= F.lit(newest - dt.timedelta(seconds=ttl_seconds)))
        merged.write.mode("overwrite").parquet(f"{out}/epoch={epoch}")

    return _start(cache_entries(conns, ttl), checkpoint, trigger, "update", merge)


def _ttl_seconds(ttl: str) -> int:
    amount, unit = ttl.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
    return int(amount) * scale[unit.rstrip("s")]


def cache_as_of(cache: DataFrame, as_of: dt.datetime, ttl: str = "1 hour") -> DataFrame:
    """Cache rows whose second lies in ``[as_of - ttl, as_of]``."""
    lo = as_of - dt.timedelta(seconds=_ttl_seconds(ttl))
    return cache.where((F.col("second") >= ts_lit(lo)) & (F.col("second") <= ts_lit(as_of)))


# --- daily statistics -----------------------------------------------------------

def start_daily_stats(conns: DataFrame, out: str, checkpoint: str,
                      trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Maintain per (date, hotspot) connections, distinct devices and bytes.

    Each micro-batch is reduced to per (date, hotspot, MAC) partials written
    under its epoch and month; then only the months it touched are recomputed
    from all partials of those months and replaced in the output, which is
    partitioned by month. Late facts simply touch an older month.
    """
    spark = conns.sparkSession
    partials = f"{out}/_partials"

    def merge(batch: DataFrame, epoch: int) -> None:
        day = utc_date("timestamp")
        part = (batch.groupBy(day.alias("connection_date"), "hotspot_id", "src_mac")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("packet_size").alias("b"))
                .withColumn("month", F.date_format("connection_date", "yyyy_MM"))
                .withColumn("epoch", F.lit(epoch)))
        (part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month", "epoch").parquet(partials))
        months = [r[0] for r in spark.read.parquet(partials).where(F.col("epoch") == epoch)
                  .select("month").distinct().collect()]
        if not months:
            return
        allp = spark.read.parquet(partials).where(
            F.col("month").isin(*months) & (F.col("epoch") <= epoch))
        stats = (allp.groupBy("month", "connection_date", "hotspot_id")
                 .agg(F.sum("n").cast("long").alias("connection_count"),
                      F.count_distinct("src_mac").alias("unique_users"),
                      F.sum("b").cast("long").alias("total_bytes")))
        (stats.repartition("month").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("month")
         .parquet(f"{out}/stats"))

    return _start(conns, checkpoint, trigger, "append", merge)


# --- dashboard ----------------------------------------------------------------

def start_dashboard(conns: DataFrame, out: str, checkpoint: str, newest: int = 10,
                    trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Refresh the dashboard row at every trigger.

    Small per-epoch state: totals, counts per protocol and the ``newest``
    facts; the device set grows by the MACs each batch sees for the first
    time, so the distinct count is exact without re-reading all facts.
    """
    spark = conns.sparkSession

    def merge(batch: DataFrame, epoch: int) -> None:
        prev_epoch = _versions_before(spark, f"{out}/totals", epoch)
        b = batch.select("id", "timestamp", "src_mac", "protocol", "packet_size")
        totals = b.agg(F.count(F.lit(1)).alias("total_connections"),
                       F.coalesce(F.sum("packet_size"), F.lit(0)).cast("long").alias("total_bytes"))
        protos = b.groupBy("protocol").agg(F.count(F.lit(1)).alias("count"))
        top = b.select("id", "timestamp")
        macs = b.select("src_mac").distinct()
        if prev_epoch is not None:
            totals = (totals.unionByName(_read_epoch(spark, f"{out}/totals", prev_epoch))
                      .agg(F.sum("total_connections").cast("long").alias("total_connections"),
                           F.sum("total_bytes").cast("long").alias("total_bytes")))
            protos = (protos.unionByName(_read_epoch(spark, f"{out}/protocols", prev_epoch))
                      .groupBy("protocol").agg(F.sum("count").cast("long").alias("count")))
            top = top.unionByName(_read_epoch(spark, f"{out}/newest", prev_epoch))
            seen = spark.read.parquet(f"{out}/devices").where(F.col("epoch") < epoch)
            macs = macs.join(seen.select("src_mac"), "src_mac", "left_anti")
        top = top.orderBy(F.col("timestamp").desc(), F.col("id").desc()).limit(newest)
        macs.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(f"{out}/devices")
        for name, df in (("totals", totals), ("protocols", protos), ("newest", top)):
            df.write.mode("overwrite").parquet(f"{out}/{name}/epoch={epoch}")

    return _start(conns, checkpoint, trigger, "append", merge)


def dashboard_row(spark: SparkSession, out: str) -> DataFrame:
    """The current dashboard row from the state ``start_dashboard`` maintains."""
    epoch = _versions_before(spark, f"{out}/totals", 1 << 62)
    if epoch is None:
        return spark.createDataFrame(
            [(0, 0, 0, [], [])],
            "total_connections bigint, total_bytes bigint, unique_devices bigint, "
            "protocol_counts array<struct<protocol:string,count:bigint>>, newest_ids array<bigint>")
    totals = _read_epoch(spark, f"{out}/totals", epoch)
    devices = (spark.read.parquet(f"{out}/devices").where(F.col("epoch") <= epoch)
               .agg(F.count(F.lit(1)).alias("unique_devices")))
    protos = (_read_epoch(spark, f"{out}/protocols", epoch)
              .agg(F.array_sort(
                  F.collect_list(F.struct((-F.col("count")).alias("k"),
                                          F.col("protocol").isNull().alias("n"),
                                          "protocol", "count"))).alias("_p"))
              .select(F.transform("_p", lambda s: F.struct(s["protocol"].alias("protocol"),
                                                            s["count"].alias("count")))
                      .alias("protocol_counts")))
    newest = (_read_epoch(spark, f"{out}/newest", epoch)
              .agg(F.array_sort(F.collect_list(F.struct(
                  (-F.unix_micros("timestamp")).alias("t"), (-F.col("id")).alias("i"), "id")))
                   .alias("_n"))
              .select(F.transform("_n", lambda s: s["id"]).alias("newest_ids")))
    parts = (totals.unionByName(devices, allowMissingColumns=True)
             .unionByName(protos, allowMissingColumns=True)
             .unionByName(newest, allowMissingColumns=True))
    return parts.agg(
        F.max("total_connections").cast("long").alias("total_connections"),
        F.max("total_bytes").cast("long").alias("total_bytes"),
        F.max("unique_devices").cast("long").alias("unique_devices"),
        F.max("protocol_counts").alias("protocol_counts"),
        F.max("newest_ids").alias("newest_ids"))


# --- search documents ------------------------------------------------------------

SEARCH_DOC_SCHEMA = ("file string, line_no bigint, timestamp_text string, hotspot_name string, "
                     "in_interface string, out_interface string, connection_state string, "
                     "src_mac string, protocol string, src_ip string, dst_ip string, "
                     "packet_size int, day string")


def start_search_export(lines: DataFrame, out: str, checkpoint: str, year: int,
                        trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Emit each accepted line as a JSON search document in its event day's folder.

    Parsing and validation are stateless, so they run inside the stream; the
    file sink commits each micro-batch atomically through its log, so a
    restart never writes a document twice.
    """
    accepted = P.accepted_connections(lines, year)
    docs = S.search_documents(accepted)
    return _start(docs, checkpoint, trigger, "append", format="json", path=out,
                  partitionBy=["day"])


# --- log ingest ---------------------------------------------------------------

def start_log_ingest(lines: DataFrame, root: str, checkpoint: str, year: int,
                     aliases: DataFrame, as_of: dt.datetime | None = None,
                     trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Ingest each micro-batch of numbered lines into the store at ``root``.

    Per batch: directories seen for the first time are upserted as active
    hotspots, lines are parsed with the tolerant grammar and hosts mapped
    through ``aliases``, refused lines are quarantined, facts are appended by
    event month, and device state is merged. An epoch is one commit of the
    store: a replayed one is skipped, an interrupted one leaves nothing behind.
    """
    from ..plans.ingest import ingest_batch
    spark = lines.sparkSession

    def load(batch: DataFrame, epoch: int) -> None:
        dirs = batch.select(F.col("directory").alias("name")).distinct()
        ingest_batch(spark, batch, root, year, f"epoch-{epoch}", lenient=True,
                     aliases=aliases, as_of=as_of, discovered=dirs)

    return _start(lines, checkpoint, trigger, "append", load)


def stream_ingest(spark: SparkSession, roots: list[str] | str, store: str, checkpoint: str, year: int,
                  aliases: DataFrame, trigger: str | None = DEFAULT_TRIGGER, glob: str = "*.log",
                  settle_seconds: float = 60) -> StreamingQuery:
    """Follow the log trees ``<root>/<hotspot>/<glob>`` and load every new line into the store.

    Lines added to a known file are loaded from where the last trigger stopped; new files, folders and
    roots join in when they appear. With ``trigger=None`` what is there now is loaded and the
    query ends. Each trigger is one commit of the store, so a restart loses and repeats nothing. Where logs are rotated by
    renaming, take ``*.log*`` as ``glob``: the store knows renamed files by their content.
    """
    from ..plans.ingest import ingest_batch
    roots = [roots] if isinstance(roots, str) else list(roots)
    name = f"{zlib.crc32(json.dumps(roots).encode()):08x}"

    def load(batch: DataFrame, epoch: int) -> None:
        known = S.read_snapshot(spark, store, "known_logs")
        lines = written(number_new_lines(batch, known), "new-lines")
        ingest_batch(spark, lines, store, year, f"{name}-{epoch}", lenient=True, aliases=aliases,
                     discovered=lines.select(F.col("directory").alias("name")))

    return _start(growing_log_stream(spark, roots, glob, settle_seconds), checkpoint, trigger, "append", load)
