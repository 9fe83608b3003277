"""Pipeline jobs that write tables or landed files, each taking a Spark session
and the folder of landed tables.

Tables are kept under the folder that the ``stridewise.root`` setting names, so a
later run continues from them. Without it every run writes into a fresh workspace
under the cluster's shared folder (``spark.checkpoint.dir``). The job returns what
it published, read back from storage.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewise import schemas
from stridewise.functions.time import captured_at
from stridewise.jobs import run_as_of
from stridewise.plans import forecast, gold, quality, refresh, reports, silver
from stridewise.plans.params import instant
from stridewise.session import fresh_workspace
from stridewise.sources import landed, sinks
from stridewise.sources.tables import TableStore

log = logging.getLogger(__name__)

ROOT_SETTING = "stridewise.root"
DATABASE_SETTING = "stridewise.database"
UPSERT_CUT = "2026-07-01T00:00:00Z"
PLANNED_FROM = "2026-07-01"


def new_store(spark: SparkSession, workspace: str | None = None) -> TableStore:
    """The store that ``stridewise.root`` and ``stridewise.database`` name.

    Without these settings each run gets a fresh workspace and database.
    """
    workspace = workspace or spark.conf.get(ROOT_SETTING, None) or fresh_workspace(spark)
    database = spark.conf.get(DATABASE_SETTING, None) or f"stridewise_{uuid.uuid4().hex[:12]}"
    return TableStore(spark, f"{workspace}/tables", database)


def _raw_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    return landed.scan_optional(spark, lambda: landed.activity_records(spark, source_dir), schemas.RAW_ACTIVITY)


def _raw_gears(spark: SparkSession, source_dir: str) -> DataFrame:
    return landed.scan_optional(spark, lambda: landed.gear_readings(spark, source_dir), schemas.RAW_GEAR)


def _activity_batch(raw: DataFrame, as_of: str) -> DataFrame:
    return silver.activity_batch(silver.latest_records(raw), as_of)


def _log_counts(name: str, df: DataFrame) -> None:
    if "SnapshotType" in df.columns:
        row = df.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("SnapshotType") == "Current", 1)).alias("c"),
                     F.count(F.when(F.col("SnapshotType") == "Historical", 1)).alias("h")).first()
        log.info("%s: %d rows, %d Current, %d Historical", name, row.n, row.c, row.h)
    else:
        log.info("%s: %d rows", name, df.count())


def silver_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refine all landed dumps into ``stg_activities`` (created, or upserted) and return it.

    Records without an id can't be merged; they are kept in ``rejected_activities``.
    """
    store = new_store(spark)
    raw = _raw_activities(spark, source_dir)
    store.replace("rejected_activities", silver.rejected_activities(raw))
    table = refresh.upsert_activities(store, _activity_batch(raw, run_as_of(spark)))
    _log_counts("stg_activities", table)
    return table


def activity_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load dumps landed before a cut, then merge the later ones into that table."""
    store = new_store(spark)
    raw = _raw_activities(spark, source_dir)
    cut = instant(UPSERT_CUT)
    refresh.upsert_activities(store, _activity_batch(raw.where(F.col("landed_at") < cut), UPSERT_CUT))
    return refresh.upsert_activities(store, _activity_batch(raw.where(F.col("landed_at") >= cut), run_as_of(spark)))


def silver_gear_history(spark: SparkSession, source_dir: str) -> DataFrame:
    store = new_store(spark)
    table = store.overwrite("stg_gears", silver.gear_history(_raw_gears(spark, source_dir)))
    _log_counts("stg_gears", table)
    return table


def gold_fct_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    store = new_store(spark)
    as_of = run_as_of(spark)
    stg = refresh.upsert_activities(store, _activity_batch(_raw_activities(spark, source_dir), as_of))
    fct = store.replace("fct_activities", gold.fct_activities(stg, as_of))
    _log_counts("fct_activities", fct)
    return fct


def endurance_insight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heart rate at equal speed by quarter, read from the published activity fact."""
    return reports.endurance_insight(gold_fct_activities(spark, source_dir))


def outing_time_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast moving times and hold them against the real ones.

    Outings before ``PLANNED_FROM`` are what the forecast learns from; the later ones stand
    in for planned outings. The fitted forecast stays in ``outing_forecast`` for outings to
    come, its error beside that of a plain forecast in ``outing_forecast_error``.
    """
    outings = forecast.timed_outings(gold_fct_activities(spark, source_dir))
    store, first_planned = new_store(spark), F.lit(PLANNED_FROM).cast("date")
    sums = store.replace("outing_sums", forecast.pace_sums(outings.where(F.col("ActivityDate") < first_planned)))
    fitted = store.replace("outing_forecast", forecast.fit_forecast(sums))
    planned = outings.where(F.col("ActivityDate") >= first_planned)
    forecasts = store.replace("planned_outings", forecast.forecast_minutes(fitted, planned))
    error = store.replace("outing_forecast_error", forecast.forecast_error(forecasts, sums)).first()
    log.info("%d outings: %s minutes off in total, a plain forecast %s", *error)
    return forecasts.select("ActivityID", F.col("MovingTime_min").alias("ActualMin"), "ForecastMin")


def gold_dim_gears(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_store(spark).replace("dim_gears", gold.dim_gears(_raw_gears(spark, source_dir)))


def gold_fct_gears(spark: SparkSession, source_dir: str) -> DataFrame:
    store = new_store(spark)
    hist = store.overwrite("stg_gears", silver.gear_history(_raw_gears(spark, source_dir)))
    return store.replace("fct_gears", gold.fct_gears(hist))


def gold_dim_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    store = new_store(spark)
    as_of = run_as_of(spark)
    stg = refresh.upsert_activities(store, _activity_batch(_raw_activities(spark, source_dir), as_of))
    fct = store.replace("fct_activities", gold.fct_activities(stg, as_of))
    hist = store.overwrite("stg_gears", silver.gear_history(_raw_gears(spark, source_dir)))
    fctg = store.replace("fct_gears", gold.fct_gears(hist))
    return store.replace("dim_snapshot", gold.dim_snapshot(fct, fctg))


def refresh_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring all tables up to date and return each table's counts.

    With ``stridewise.root`` set, the run continues the tables of earlier runs and needs
    only what has landed since.
    """
    return refresh.refresh_star(new_store(spark), _raw_activities(spark, source_dir), _raw_gears(spark, source_dir),
                                run_as_of(spark))


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the tables hold after a refresh, from the counts that it logs while writing them."""
    store = new_store(spark)
    refresh.refresh_star(store, _raw_activities(spark, source_dir), _raw_gears(spark, source_dir), run_as_of(spark))
    return (refresh.refresh_log(store).where(F.col("AsOf") == instant(run_as_of(spark)))
            .select("TableName", "Rows", "CurrentRows", "HistoricalRows", "RejectedRows"))


def raw_dump_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Defect counts per landed dump; rows without an id go to a quarantine folder."""
    raw = _raw_activities(spark, source_dir)
    quarantine = f"{fresh_workspace(spark)}/quarantine/activity_records"
    silver.rejected_activities(raw).write.mode("errorifexists").parquet(quarantine)
    log.info("quarantined rows without id under %s", quarantine)
    return quality.raw_dump_validation(raw)


def land_activity_dumps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every dump under its athlete and capture folder and report what was landed."""
    root = f"{fresh_workspace(spark)}/landing/activities"
    sinks.land_history(_raw_activities(spark, source_dir), root)
    return landing_report(landed.scan_json_lines(spark, root, schemas.RAW_ACTIVITY))


def landing_report(landed_rows: DataFrame) -> DataFrame:
    """Records, distinct ids and NULL ids per landed dump."""
    return landed_rows.groupBy("file_name").agg(
        F.max("athlete_id").alias("AthleteID"),
        F.count(F.lit(1)).alias("Records"),
        F.countDistinct("id").alias("DistinctIds"),
        F.count(F.when(F.col("id").isNull(), 1)).alias("NullIds"),
    ).select("file_name", "AthleteID", captured_at(F.col("file_name")).alias("CapturedAt"),
             "Records", "DistinctIds", "NullIds")


def land_gear_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land each gear fetch under its capture folder and report the landed snapshots."""
    root = f"{fresh_workspace(spark)}/landing/gears"
    sinks.land_snapshots(_raw_gears(spark, source_dir), root)
    back = landed.scan_json_lines(spark, root, schemas.RAW_GEAR)
    return back.groupBy("file_name").agg(
        F.max("id").alias("GearID"), F.max("athlete_id").alias("AthleteID"), F.count(F.lit(1)).alias("Copies"),
    ).select("file_name", "GearID", "AthleteID", captured_at(F.col("file_name")).alias("CapturedAt"), "Copies")
