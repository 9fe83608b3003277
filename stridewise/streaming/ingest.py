"""Incremental loads of landed files with Structured Streaming.

A file stream over the landing folder hands each micro-batch of newly landed
files to ``foreachBatch``, which merges it into the silver tables of a
``TableStore``. The stream's checkpoint records consumed files, so a stopped
query resumes where it left off; every merge is idempotent, so a batch replayed
after a failure changes nothing. Newest capture wins regardless of arrival
order, so a late file never replaces a newer record.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridewise import schemas
from stridewise.functions.categories import categorize
from stridewise.functions.numeric import metres_to_km
from stridewise.functions.time import utc_date
from stridewise.operators.merge import merge_latest
from stridewise.plans import gear_reports, refresh, silver
from stridewise.sources.tables import TableStore

log = logging.getLogger(__name__)

ACTIVITIES = "stg_activities"
GEAR_READINGS = refresh.GEAR_READINGS
GEAR_HISTORY = "stg_gears"
MAINTENANCE_ALERTS = "maintenance_alerts"
CATEGORY_TOTALS = "category_totals"
PART = "StoragePart"


def landed_stream(spark: SparkSession, landing_root: str, schema, max_files_per_trigger: int | None = None,
                  file_format: str = "json") -> DataFrame:
    """New files under a landing folder as a stream of raw records (partition folders dropped)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(file_format).load(landing_root).select(*[f.name for f in schema.fields])


@contextmanager
def _kept(rows: DataFrame) -> Iterator[DataFrame]:
    """Rows that are read several times, held in storage meanwhile."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def _run(stream: DataFrame, fold, checkpoint: str, name: str) -> None:
    """Run ``fold`` on every micro-batch of newly landed files, then stop.

    The micro-batch is bounded by ``maxFilesPerTrigger``. It isn't held in storage: a fold
    keeps what it reads more than once, which is much less than all landed copies.
    ``fold`` also gets the stream's id and the batch number: numbers start again with
    every new checkpoint, the id tells them apart.
    """
    def run_fold(batch: DataFrame, epoch: int) -> None:
        if not batch.isEmpty():
            fold(batch, batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId"), epoch)

    query = (stream.writeStream.queryName(name).foreachBatch(run_fold)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _category_contributions(rows: DataFrame) -> DataFrame:
    return rows.select(categorize(F.col("SportType")).alias("SportCategory"),
                       metres_to_km(F.col("Distance_m")).try_cast("decimal(28,2)").alias("_km"))


def _add_totals(totals: DataFrame, plus: DataFrame, minus: DataFrame, applied: dict[str, int]) -> DataFrame:
    """Totals after adding the new contributions and retracting the old ones (exact decimals)."""
    def signed(rows: DataFrame, sign: int) -> DataFrame:
        return _category_contributions(rows).select(
            "SportCategory", F.lit(sign).alias("_n"), (sign * F.col("_km")).alias("_km"),
            F.when(F.col("_km").isNotNull(), sign).otherwise(0).cast("long").alias("_km_values"))

    delta = signed(plus, 1).unionByName(signed(minus, -1))
    current = totals.select("SportCategory", F.col("Activities").alias("_n"), "_km", "_km_values")
    summed = current.unionByName(delta).groupBy("SportCategory").agg(
        F.sum("_n").alias("Activities"),
        F.sum("_km").alias("_km"),
        F.sum("_km_values").alias("_km_values"))
    return summed.where(F.col("Activities") > 0).select(
        "SportCategory", F.col("Activities").cast("long").alias("Activities"),
        F.when(F.col("_km_values") > 0, F.col("_km").cast("decimal(38,2)")).alias("_km"), "_km_values",
        F.create_map(*[F.lit(x) for item in applied.items() for x in item]).cast("map<string,bigint>").alias("_applied"))


def _empty_totals(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "SportCategory string, Activities long, _km decimal(38,2), _km_values long, "
                                     "_applied map<string,bigint>")


def category_totals(store: TableStore) -> DataFrame:
    """The live category totals as published: Activities and TotalKm per sport category."""
    t = store.read(CATEGORY_TOTALS)
    return t.select("SportCategory", "Activities", F.col("_km").cast("double").alias("TotalKm"))


def touched_activities(store: TableStore, incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored activities that a batch can change, and the batch, both with their part of the table.

    Athletes are dealt out over the parts, so a batch of a few athletes touches few.
    A stored activity never leaves its part, even if it comes back under another
    athlete. To find the parts, only the ids of the whole table are read.
    """
    parts = int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    home = F.pmod(F.xxhash64("AthleteID"), F.lit(parts)).cast("int")
    divided = store.exists(ACTIVITIES) and PART in store.part_columns(ACTIVITIES)
    if divided:
        stored = store.read(ACTIVITIES)
    elif store.exists(ACTIVITIES):
        stored = refresh.stored_activities(store).withColumn(PART, home)
    else:
        stored = store.empty(schemas.STORED_ACTIVITIES).withColumn(PART, home)
    held = stored.select("ActivityID", F.col(PART).alias("_held"))
    placed = (incoming.join(held, "ActivityID", "left").withColumn(PART, F.coalesce("_held", home)).drop("_held")
              .persist(StorageLevel.MEMORY_AND_DISK))
    if divided:
        stored = stored.where(F.col(PART).isin([r[PART] for r in placed.select(PART).distinct().collect()]))
    return stored, placed


def ingest_activities(spark: SparkSession, landing_root: str, store: TableStore, checkpoint: str,
                      max_files_per_trigger: int | None = None, track_category_totals: bool = False,
                      file_format: str = "json") -> None:
    """Fold newly landed activity dump files into ``stg_activities``; optionally keep category totals.

    Each micro-batch is refined like the batch job (NULL ids skipped, newest
    capture per id), stamped with the batch time and merged; only the parts of the
    table that hold its activities or athletes are written again. With
    ``track_category_totals`` the batch's changes are applied to a totals table:
    the new contribution of each touched activity is added and its previous one
    retracted. The totals are written before the silver table and carry the last
    batch of each stream, so a batch replayed after either write is applied exactly once.
    """

    def fold(batch: DataFrame, stream_id: str, epoch: int) -> None:
        stamp = datetime.now(timezone.utc)
        incoming = silver.activity_batch(silver.latest_records(batch), stamp)
        before, incoming = touched_activities(store, incoming)
        merged = merge_latest(before, incoming, ["ActivityID"], refresh.NEWEST)
        if track_category_totals:
            if not store.exists(CATEGORY_TOTALS):  # activities that other loads have stored count too
                nothing = store.empty(schemas.STORED_ACTIVITIES)
                stored = refresh.stored_activities(store) if store.exists(ACTIVITIES) else nothing
                store.replace(CATEGORY_TOTALS, _add_totals(_empty_totals(spark), stored, nothing, {stream_id: epoch - 1}))
            totals = store.read(CATEGORY_TOTALS)
            known = totals.select("_applied").first()
            applied = dict(known["_applied"]) if known else {}
            if applied.get(stream_id, -1) < epoch:
                touched = incoming.select("ActivityID")
                old = before.join(touched, "ActivityID", "left_semi")
                new = merged.join(touched, "ActivityID", "left_semi")
                store.replace(CATEGORY_TOTALS, _add_totals(totals, new, old, applied | {stream_id: epoch}))
        store.replace_parts(ACTIVITIES, merged, PART)
        incoming.unpersist()
        log.info("batch %d merged into %s", epoch, ACTIVITIES)

    _run(landed_stream(spark, landing_root, schemas.RAW_ACTIVITY, max_files_per_trigger, file_format), fold, checkpoint,
         "ingest_activities")


def ingest_gear_history(spark: SparkSession, landing_root: str, store: TableStore, checkpoint: str,
                        max_files_per_trigger: int | None = None, file_format: str = "json") -> None:
    """Keep ``stg_gears`` equal to the history of every gear reading landed so far."""
    _keep_per_gear(landed_stream(spark, landing_root, schemas.RAW_GEAR, max_files_per_trigger, file_format),
                   store, checkpoint, GEAR_HISTORY, silver.gear_history)


def track_maintenance_alerts(spark: SparkSession, landing_root: str, store: TableStore, checkpoint: str,
                             max_files_per_trigger: int | None = None, every_km: int = 500,
                             file_format: str = "json") -> None:
    """Keep ``maintenance_alerts`` equal to the alerts over every gear reading landed so far.

    A late reading corrects the alerts that it changes; no interval is reported twice.
    """
    _keep_per_gear(landed_stream(spark, landing_root, schemas.RAW_GEAR, max_files_per_trigger, file_format),
                   store, checkpoint, MAINTENANCE_ALERTS, lambda readings: gear_reports.maintenance_alerts(readings, every_km))


def _keep_per_gear(stream: DataFrame, store: TableStore, checkpoint: str, table: str,
                   build: Callable[[DataFrame], DataFrame]) -> None:
    """Keep a table that ``build`` derives from each gear's readings alone up to date.

    Each batch's readings are kept under the stream's id and the batch number (a
    replayed batch rewrites its own folder); only gears touched by the batch
    are rebuilt from all their readings (a late reading can change rows before and
    after it), and the other gears' rows are carried over.
    """
    def fold(batch: DataFrame, stream_id: str, epoch: int) -> None:
        with _kept(batch):
            readings = store.add_part(GEAR_READINGS, batch, f"{stream_id}-{epoch}")
            touched = batch.select(F.col("id")).distinct()
            rebuilt = build(readings.join(touched, "id", "left_semi"))
            if store.exists(table):
                kept = store.read(table).join(touched.withColumnRenamed("id", "GearID"), "GearID", "left_anti")
                rebuilt = kept.unionByName(rebuilt)
            store.replace(table, rebuilt)
        log.info("batch %d rebuilt %s for the touched gears", epoch, table)

    _run(stream, fold, checkpoint, table)


FIRST_LANDINGS = "first_landings"
NEW_UPLOADS = "new_uploads_by_landing_day"


def first_landing_rows(rows: DataFrame) -> DataFrame:
    """Per activity id, the rows at its smallest ``landed_at``: (id, FirstLandedAt, athlete_id)."""
    per_athlete = rows.where(F.col("id").isNotNull()).groupBy("id", "athlete_id").agg(F.min("landed_at").alias("FirstLandedAt"))
    firsts = per_athlete.withColumn("_min", F.min("FirstLandedAt").over(Window.partitionBy("id")))
    return firsts.where(F.col("FirstLandedAt") == F.col("_min")).select("id", "FirstLandedAt", "athlete_id")


def daily_new_uploads(first_landings: DataFrame) -> DataFrame:
    """Activities first seen, and their athletes, per UTC landing day."""
    return first_landings.groupBy(utc_date(F.col("FirstLandedAt")).alias("LandingDate")).agg(
        F.countDistinct("id").alias("NewActivities"), F.countDistinct("athlete_id").alias("NewAthletes"))


def track_new_uploads(spark: SparkSession, landing_root: str, store: TableStore, checkpoint: str,
                      max_files_per_trigger: int | None = None, file_format: str = "json") -> None:
    """Maintain first landings per activity and the daily counts of new uploads.

    A late file holding an older landing of a known id moves the id to the
    earlier day. Only the days a batch touches (the old and new first-landing
    days of its ids) are recounted; the counts are written before the
    first-landing state, so a batch replayed after either write is recounted
    from the same state and gives the same result.
    """

    def fold(batch: DataFrame, stream_id: str, epoch: int) -> None:
        with _kept(first_landing_rows(batch)) as incoming:
            merged, moved_from = incoming, None
            if store.exists(FIRST_LANDINGS):
                before = store.read(FIRST_LANDINGS)
                merged = first_landing_rows(before.unionByName(incoming).withColumnRenamed("FirstLandedAt", "landed_at"))
                moved_from = before.join(incoming.select("id").distinct(), "id", "left_semi")
            with _kept(merged):
                count_days(merged, incoming, moved_from)
                store.replace(FIRST_LANDINGS, merged)

    def count_days(merged: DataFrame, incoming: DataFrame, moved_from: DataFrame | None) -> None:
        touched = merged.join(incoming.select("id").distinct(), "id", "left_semi")
        if moved_from is not None:
            touched = touched.unionByName(moved_from)
        days = touched.select(utc_date(F.col("FirstLandedAt")).alias("LandingDate")).distinct()
        recount = daily_new_uploads(
            merged.withColumn("LandingDate", utc_date(F.col("FirstLandedAt"))).join(days, "LandingDate", "left_semi")
            .drop("LandingDate"))
        if store.exists(NEW_UPLOADS):
            recount = store.read(NEW_UPLOADS).join(days, "LandingDate", "left_anti").unionByName(recount)
        store.replace(NEW_UPLOADS, recount)

    _run(landed_stream(spark, landing_root, schemas.RAW_ACTIVITY, max_files_per_trigger, file_format), fold, checkpoint,
         "track_new_uploads")
