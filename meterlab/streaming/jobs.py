"""Structured Streaming jobs over arriving readings.

Each job reads the readings folder as a file stream with the declared schema, keeps its
progress in a checkpoint under the work folder and writes its result table with
``foreachBatch``. Sinks are idempotent per micro-batch (a replayed batch after a crash
changes nothing), and aggregation state lives in Spark's checkpointed state store, so a
restart resumes without loss or double counting. ``trigger(availableNow=True)`` processes
everything that has arrived and stops; a long-running deployment uses a processing-time
trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.functions import epoch_micros, hour_start, is_half_hour_grid, parse_reading_time
from meterlab.functions.calendar import MICROS_PER_DAY, MICROS_PER_HOUR
from meterlab.sources.storage import checkpointed, small_tasks
from meterlab.sources.tables import READINGS_SCHEMA, table_path
from meterlab.streaming.merge import merge_partitions, read_if_exists
from meterlab.streaming.upsert import keep_latest_versions, latest_versions, month_key

LATE_AFTER_MICROS = 2 * MICROS_PER_DAY
IGNORE_AFTER_MICROS = 30 * MICROS_PER_DAY
MEMBER_BUCKETS = 64


def readings_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The readings dataset under ``root`` as a stream, read with the declared schema.

    The path is given as a glob so that both a single Parquet file and a folder of arriving
    files work.
    """
    path = table_path(root, "meter_readings")
    glob = path[:-1] + f"[{path[-1]}]"
    reader = spark.readStream.schema(READINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(glob)


def run_to_end(stream: DataFrame, checkpoint: str, handler, output_mode: str = "append") -> None:
    """Run ``handler(batch_df, batch_id)`` over all available input, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_ingest_readings(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Upsert arriving readings into a table of the latest version per (meter, half hour).

    Rows whose time does not parse go to a quarantine table, written per micro-batch with
    dynamic partition overwrite so a replayed batch replaces its own rows.
    """
    target = f"{work}/stream_readings"
    quarantine = f"{work}/stream_readings_quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        bad = batch.where(parse_reading_time("tstp").isNull()).withColumns(
            {"reason": F.lit("bad_time"), "batch_id": F.lit(batch_id)}
        )
        (
            bad.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(quarantine)
        )
        versions = latest_versions(batch).withColumn("ym", month_key("ts"))
        merge_partitions(spark, target, versions, "ym", keep_latest_versions)

    run_to_end(readings_stream(spark, root), f"{work}/checkpoints/stream_ingest_readings", handle)
    return _read_or_empty(spark, target, "lclid string, ts timestamp_ntz, kwh double, received_at timestamp_ntz").select(
        "lclid", "ts", "kwh", "received_at"
    )


def stream_dedup_readings(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Append each distinct arriving row once to a table partitioned by arrival date.

    The table itself is the memory of rows already seen: a batch's distinct rows are
    anti-joined (null-safe on all columns) against the partitions of their arrival dates, so
    state never accumulates in the stream and a replayed batch appends nothing.
    """
    target = f"{work}/stream_distinct_readings"
    cols = [f.name for f in READINGS_SCHEMA.fields]

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates().withColumn("received_date", F.to_date("received_at"))
        existing = read_if_exists(spark, target)
        if existing is not None:
            dates = [r[0] for r in rows.select("received_date").distinct().collect()]
            seen = existing.where(F.col("received_date").isin(dates))
            cond = [rows[c].eqNullSafe(seen[c]) for c in cols]
            rows = rows.join(seen, cond, "left_anti")
        # Gathered by arrival date, a date becomes a few files instead of one from every task.
        with small_tasks(rows.sparkSession):
            rows.hint("rebalance", "received_date").write.mode("append").partitionBy("received_date").parquet(target)

    run_to_end(readings_stream(spark, root), f"{work}/checkpoints/stream_dedup_readings", handle)
    return _read_or_empty(spark, target, READINGS_SCHEMA).select(*cols)


def late_arrivals(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Per arrival date: rows received, rows more than 48 hours late, and the longest delay.

    A streaming aggregation keyed by arrival date (bounded: one group per day) keeps running
    counts in the checkpointed state store; each micro-batch rewrites the small result table.
    """
    target = f"{work}/late_arrivals"
    stream = readings_stream(spark, root)
    ts = parse_reading_time("tstp")
    delay_us = epoch_micros("received_at") - epoch_micros(ts)
    counts = stream.groupBy(F.to_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(ts.isNotNull() & (delay_us > LATE_AFTER_MICROS)).alias("n_late"),
        F.max(delay_us / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    run_to_end(counts, f"{work}/checkpoints/late_arrivals", handle, output_mode="complete")
    return _read_or_empty(spark, target, "received_date date, n_rows bigint, n_late bigint, max_delay_hours double")


def stream_meter_last_seen(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Per meter: latest reading time, latest arrival and row count, kept as streaming state.

    Update mode emits only meters that changed in a micro-batch; they replace their rows in
    a target bucketed by a hash of the meter id, so each batch rewrites few buckets.
    """
    target = f"{work}/meter_last_seen"
    stream = readings_stream(spark, root)
    agg = stream.groupBy("lclid").agg(
        F.max(parse_reading_time("tstp")).alias("last_ts"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("n_rows"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        updates = batch.withColumn("bucket", F.pmod(F.xxhash64("lclid"), F.lit(MEMBER_BUCKETS)).cast("int"))

        def replace(current: DataFrame, upd: DataFrame) -> DataFrame:
            return current.join(upd.select("lclid"), "lclid", "left_anti").unionByName(upd)

        merge_partitions(spark, target, updates, "bucket", replace)

    run_to_end(agg, f"{work}/checkpoints/stream_meter_last_seen", handle, output_mode="update")
    return _read_or_empty(
        spark, target, "lclid string, last_ts timestamp_ntz, last_received_at timestamp_ntz, n_rows bigint"
    ).select("lclid", "last_ts", "last_received_at", "n_rows")


def stream_hourly_segment_load(spark: SparkSession, root: str, work: str, households: DataFrame) -> DataFrame:
    """Hourly energy per segment group from arriving readings, corrected as newer versions arrive.

    Readings received more than 30 days after their time are ignored. Each micro-batch merges
    its latest versions into a versions store, then recomputes the hours it touched from the
    store and replaces them in the hourly table (both partitioned by month).
    """
    versions_store = f"{work}/hourly_load_versions"
    target = f"{work}/hourly_segment_load"
    groups = households.select("lclid", "acorn_grouped")

    def handle(batch: DataFrame, batch_id: int) -> None:
        ts = parse_reading_time("tstp")
        timely = batch.where(
            ts.isNotNull() & (epoch_micros("received_at") - epoch_micros(ts) <= IGNORE_AFTER_MICROS)
        )
        versions = latest_versions(timely).withColumn("ym", month_key("ts"))
        versions = merge_partitions(spark, versions_store, versions, "ym", keep_latest_versions)
        hours = checkpointed(versions.select(hour_start("ts").alias("hour_ts")).distinct())
        months = [r[0] for r in hours.select(month_key("hour_ts")).distinct().collect()]
        if not months:
            return
        stored = spark.read.parquet(versions_store).where(F.col("ym").isin(months))
        usable = stored.where(is_half_hour_grid("ts") & F.col("kwh").isNotNull())
        # One row per hour of the span, so every task can hold them.
        in_hours = usable.withColumn("hour_ts", hour_start("ts")).join(F.broadcast(hours), "hour_ts", "left_semi")
        fresh = checkpointed(
            in_hours.join(groups, "lclid", "left")
            .groupBy("hour_ts", "acorn_grouped")
            .agg(F.count(F.lit(1)).alias("n_readings"), F.sum("kwh").alias("total_kwh"))
            .withColumn("ym", month_key("hour_ts"))
        )
        # An hour whose readings all turned out missing stays as an empty row, replacing its old total.
        empty = hours.join(fresh, "hour_ts", "left_anti").select(
            "hour_ts", F.lit(None).cast("string").alias("acorn_grouped"), F.lit(0).cast("long").alias("n_readings"),
            F.lit(None).cast("double").alias("total_kwh"), month_key("hour_ts").alias("ym"),
        )

        def replace(current: DataFrame, upd: DataFrame) -> DataFrame:
            return current.join(hours, "hour_ts", "left_anti").unionByName(upd)

        merge_partitions(spark, target, fresh.unionByName(empty), "ym", replace)

    run_to_end(readings_stream(spark, root), f"{work}/checkpoints/stream_hourly_segment_load", handle)
    return _read_or_empty(
        spark, target, "hour_ts timestamp_ntz, acorn_grouped string, n_readings bigint, total_kwh double"
    ).where("n_readings > 0").select("hour_ts", "acorn_grouped", "n_readings", "total_kwh")


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty frame with ``schema`` when nothing has been written."""
    df = read_if_exists(spark, path)
    return df if df is not None else spark.createDataFrame([], schema)
