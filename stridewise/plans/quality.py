"""Checks on landed data: dump defects, late and overtaken dumps, dump-to-dump
changes, upstream deletions, stale accounts and unresolved gear references."""

from __future__ import annotations

from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridewise import schemas
from stridewise.functions.categories import MAPPED_SPORT_TYPES
from stridewise.functions.numeric import exact
from stridewise.functions.time import captured_at, parse_local_start
from stridewise.plans.params import instant
from stridewise.session import ship_by_value

ship_by_value(__name__)

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def raw_dump_validation(raw: DataFrame) -> DataFrame:
    """Defect counts per landed dump.

    Rows are first collapsed to distinct rows with a multiplicity, which both
    gives the repeated-row count and shrinks the data before the per-dump
    aggregate.
    """
    # Repeated rows are rare, so a map-side partial count would not shrink the
    # data; shuffling on the whole row first lets the collapse run in parallel.
    distinct_rows = raw.repartition(*raw.columns).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    bad_start = parse_local_start(F.col("start_date_local")).isNull()
    unmapped = F.col("sport_type").isNull() | ~F.col("sport_type").isin(*MAPPED_SPORT_TYPES)

    def rows_where(cond):
        return F.sum(F.when(cond, n).otherwise(0)).cast("long")

    return distinct_rows.groupBy("file_name").agg(
        F.sum(n).cast("long").alias("Records"),
        (F.sum(n) - F.count(F.lit(1))).cast("long").alias("RepeatedRows"),
        rows_where(F.col("id").isNull()).alias("NullIds"),
        (rows_where(F.col("id").isNotNull()) - F.countDistinct("id")).cast("long").alias("RepeatedIds"),
        rows_where(bad_start).alias("BadStart"),
        rows_where(F.col("gear_id") == "").alias("EmptyGear"),
        rows_where(unmapped).alias("UnmappedSport"),
    )


def dumps(raw: DataFrame) -> DataFrame:
    """One row per landed dump: athlete, capture instant and (latest) landing time."""
    return raw.groupBy("file_name").agg(
        F.max("athlete_id").alias("AthleteID"),
        F.max("landed_at").alias("LandedAt"),
    ).withColumn("CapturedAt", captured_at(F.col("file_name")))


def _count_overtaking(pdf: pd.DataFrame) -> pd.DataFrame:
    """For each dump of one athlete, the dumps captured later but landed earlier.

    Sorting by capture (newest first) and counting, with a Fenwick tree over
    landing ranks, the already-seen dumps that landed earlier gives every count
    in O(n log n) without forming pairs.
    """
    pdf = pdf.sort_values(["CapturedAt", "file_name"], ascending=[False, True]).reset_index(drop=True)
    landed = pdf["LandedAt"].to_numpy()
    ranks = pd.Series(landed).rank(method="dense").astype(int).to_numpy()
    size = int(ranks.max()) if len(ranks) else 0
    tree = [0] * (size + 1)

    def add(i: int) -> None:
        while i <= size:
            tree[i] += 1
            i += i & -i

    def below(i: int) -> int:
        total = 0
        while i > 0:
            total += tree[i]
            i -= i & -i
        return total

    captured = pdf["CapturedAt"].to_numpy()
    counts = [0] * len(pdf)
    i = 0
    while i < len(pdf):
        j = i
        while j < len(pdf) and captured[j] == captured[i]:
            j += 1
        for t in range(i, j):
            counts[t] = below(ranks[t] - 1)
        for t in range(i, j):
            add(ranks[t])
        i = j
    pdf["OvertakenBy"] = pd.Series(counts, dtype="int64")
    return pdf[pdf["OvertakenBy"] > 0]


def late_landing_report(raw: DataFrame) -> DataFrame:
    """Dumps that landed after a newer dump of the same athlete.

    The dump list is small (one row per extraction run and athlete); each
    athlete's dumps are ranked in one group with a dominance count, never as
    all pairs.
    """
    d = dumps(raw).where(F.col("CapturedAt").isNotNull() & F.col("LandedAt").isNotNull())
    out_schema = "file_name string, AthleteID bigint, LandedAt timestamp, CapturedAt timestamp, OvertakenBy bigint"
    counted = d.select("file_name", "AthleteID", "LandedAt", "CapturedAt").groupBy("AthleteID").applyInPandas(
        _count_overtaking, out_schema)
    delay = (F.unix_micros("LandedAt") - F.unix_micros("CapturedAt")) / F.lit(_MICROS_PER_HOUR)
    return counted.select("file_name", "AthleteID", "CapturedAt", "LandedAt", "OvertakenBy",
                          delay.cast("double").alias("DelayHours"))


def _with_ids(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("id").isNotNull()).withColumn("CapturedAt", captured_at(F.col("file_name")))


def _record_digest() -> Column:
    """Digest of all activity fields of a record; NULL differs from any value, and -0.0 equals 0.0."""
    fields = [(F.col(f.name) + F.lit(0.0)).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
              for f in schemas.RAW_ACTIVITY.fields if f.name in schemas.RAW_ACTIVITY_FIELDS]
    return F.unhex(F.md5(F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})))


def dump_diff(raw: DataFrame) -> DataFrame:
    """Added, removed, changed and unchanged activities between consecutive dumps of an athlete.

    Dumps are numbered per athlete through the small dump list. Each activity's dumps then
    meet in one place, in order: a gap before a dump means added, a gap after it removed.
    Records travel as digests, so the shuffles don't carry their text.
    """
    rows = _with_ids(raw)
    dump_list = rows.groupBy("file_name").agg(F.max("athlete_id").alias("AthleteID"),
                                              F.max("CapturedAt").alias("CapturedAt"))
    athlete = Window.partitionBy("AthleteID")
    chain = dump_list.select(
        "*", F.row_number().over(athlete.orderBy(F.col("CapturedAt").asc_nulls_first(), "file_name")).alias("_dump"),
        F.count("*").over(athlete).alias("_dumps"))
    placed = (rows.select("file_name", "id", _record_digest().alias("_record"))
              .join(chain.select("file_name", "AthleteID", "_dump", "_dumps"), "file_name").drop("file_name"))
    # one shuffle serves both the record sets and the comparison with the neighbours
    states = placed.repartition("AthleteID", "id").groupBy("AthleteID", "id", "_dump", "_dumps").agg(
        F.sort_array(F.collect_set("_record")).alias("_records"))
    w = Window.partitionBy("AthleteID", "id").orderBy("_dump")
    in_previous = F.coalesce(F.lag("_dump").over(w) == F.col("_dump") - 1, F.lit(False))
    in_next = F.coalesce(F.lead("_dump").over(w) == F.col("_dump") + 1, F.lit(False))
    same = F.col("_records") == F.lag("_records").over(w)
    found = states.select(
        "AthleteID", "_dump", F.when(~in_previous, "Added").when(same, "Unchanged").otherwise("Changed").alias("_kind"),
        (~in_next & (F.col("_dump") < F.col("_dumps"))).alias("_removed"))
    events = found.select("AthleteID", F.explode(F.array_compact(F.array(
        F.struct("_dump", "_kind"),
        F.when(F.col("_removed"), F.struct((F.col("_dump") + 1).alias("_dump"), F.lit("Removed").alias("_kind"))))))
        .alias("_event")).select("AthleteID", "_event.*")
    kinds = ["Added", "Removed", "Changed", "Unchanged"]
    counts = events.groupBy("AthleteID", "_dump").agg(*[F.count_if(F.col("_kind") == k).alias(k) for k in kinds]).alias("n")
    c = chain.alias("c")
    met = F.col("c.AthleteID").eqNullSafe(F.col("n.AthleteID")) & (F.col("c._dump") == F.col("n._dump"))
    return c.join(counts, met, "left").select(
        "c.AthleteID", "CapturedAt", "file_name", *[F.coalesce(F.col(k), F.lit(0)).cast("long").alias(k) for k in kinds])


def deleted_upstream_activities(raw: DataFrame) -> DataFrame:
    """Activities absent from their athlete's newest dump: deleted upstream, still kept in silver."""
    rows = _with_ids(raw)
    seen = rows.groupBy("athlete_id", "id").agg(F.max("CapturedAt").alias("LastSeenAt"))
    newest = rows.groupBy("athlete_id").agg(F.max("CapturedAt").alias("LatestDumpAt"))
    return (seen.join(newest, "athlete_id").where(F.col("LastSeenAt") < F.col("LatestDumpAt"))
            .select(F.col("id").alias("ActivityID"), F.col("athlete_id").alias("AthleteID"),
                    "LastSeenAt", "LatestDumpAt"))


def stale_accounts(athletes: DataFrame, raw: DataFrame, as_of: str | datetime, days: int = 30) -> DataFrame:
    """Accounts not extracted within ``days`` of ``as_of``, or never extracted."""
    per = (raw.groupBy("athlete_id", "file_name").agg(F.lit(1).alias("_one"))
           .withColumn("_cap", captured_at(F.col("file_name")))
           .groupBy("athlete_id").agg(F.max("_cap").alias("LastCapturedAt"), F.count(F.lit(1)).alias("Dumps")))
    at = instant(as_of)
    j = athletes.select("athlete_id").join(per, "athlete_id", "left")
    age = F.floor((F.unix_micros(at) - F.unix_micros(F.col("LastCapturedAt"))) / F.lit(_MICROS_PER_DAY))
    stale = F.col("LastCapturedAt").isNull() | (F.col("LastCapturedAt") < at - F.expr(f"INTERVAL {int(days)} DAYS"))
    return j.where(stale).select(
        F.col("athlete_id").alias("AthleteID"), "LastCapturedAt",
        F.coalesce(F.col("Dumps"), F.lit(0)).cast("long").alias("Dumps"), age.cast("int").alias("DaysSince"))


def present_keys(df: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """Distinct values of ``key`` that are neither NULL nor empty, computed on the executors."""
    return df.where(F.col(key).isNotNull() & (F.col(key) != "")).select(F.col(key).alias(alias or key)).distinct()


def gear_key_universe(raw_activities: DataFrame, raw_gears: DataFrame) -> DataFrame:
    """Gear ids the next extraction must fetch: referenced by activities or already known."""
    used = present_keys(raw_activities, "gear_id", "GearID").withColumn("InActivities", F.lit(True))
    known = raw_gears.where(F.col("id").isNotNull()).select(F.col("id").alias("GearID")).distinct() \
        .withColumn("Known", F.lit(True))
    j = used.join(known, "GearID", "full_outer")
    return j.select("GearID", F.coalesce("InActivities", F.lit(False)).alias("InActivities"),
                    F.coalesce("Known", F.lit(False)).alias("Known"))


def orphan_gear_references(silver: DataFrame, dim_gears: DataFrame) -> DataFrame:
    """Gear ids used by activities that have no gear record."""
    used = silver.where(F.col("GearID").isNotNull() & (F.col("GearID") != ""))
    per = used.groupBy("GearID", "AthleteID").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(exact(F.col("Distance_m"))).alias("_m"))
    orphans = per.join(dim_gears.select("GearID"), "GearID", "left_anti")
    return orphans.groupBy("GearID").agg(
        F.sum("_n").cast("long").alias("Activities"),
        F.count("AthleteID").alias("Athletes"),
        (F.sum("_m") / F.lit(1000)).cast("double").alias("TotalKm"),
    )
