"""Choosing the two snapshots a run compares, and checking that they exist.

Weekly public feeds carry ISO ``year``/``week`` columns (a folder layout
``year=/week=`` turns them into partition columns). Daily connected feeds are
told apart by the calendar day of their load time ``reg_date``.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creatorlens.functions.columns import day_range
from creatorlens.schemas import RAW_SCHEMAS
from creatorlens.sources.tables import conform, read_table_at

log = logging.getLogger("creatorlens.snapshots")

Week = tuple[int, int]


class SnapshotMissing(RuntimeError):
    """A feed lacks a snapshot the run needs; raised before any scoring work."""


def iso_week(day: dt.date) -> Week:
    y, w, _ = day.isocalendar()
    return (y, w)


def candidate_weeks(as_of: dt.date, weeks_back: int) -> list[Week]:
    """ISO weeks of ``as_of`` minus 0 .. weeks_back - 1 whole weeks, oldest first."""
    return sorted({iso_week(as_of - dt.timedelta(weeks=i)) for i in range(weeks_back)})


def _week_filter(weeks: Iterable[Week]):
    cond = F.lit(False)
    for y, w in weeks:
        cond = cond | ((F.col("year") == y) & (F.col("week") == w))
    return cond


def weeks_present(tables: Mapping[str, DataFrame], weeks: Iterable[Week]) -> DataFrame:
    """(table_name, year, week) for each candidate week that has at least one row."""
    weeks = list(weeks)
    parts = [df.filter(_week_filter(weeks)).select(F.lit(name).alias("table_name"), "year", "week").distinct()
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def weekly_snapshot_pair(tables: Mapping[str, DataFrame], as_of: dt.date, weeks_back: int = 2) -> DataFrame:
    """Per table, the two latest candidate weeks with data, ordered by (year, week).

    A table with fewer than two such weeks gets no row. The window here runs
    over at most ``weeks_back`` rows per table.
    """
    present = weeks_present(tables, candidate_weeks(as_of, weeks_back))
    w = Window.partitionBy("table_name").orderBy(F.col("year").desc(), F.col("week").desc())
    ranked = present.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 2)
    return (ranked.groupBy("table_name")
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.min(F.struct("year", "week")).alias("_prev"), F.max(F.struct("year", "week")).alias("_cur"))
            .filter(F.col("_n") == 2)
            .select(F.lit(as_of).alias("as_of"), "table_name",
                    F.col("_prev.year").alias("prev_year"), F.col("_prev.week").alias("prev_week"),
                    F.col("_cur.year").alias("cur_year"), F.col("_cur.week").alias("cur_week")))


def choose_weeks(tables: Mapping[str, DataFrame], as_of: dt.date, weeks_back: int = 2) -> dict[str, tuple[Week, Week]]:
    """The chosen (prev, cur) week of every table; raises :class:`SnapshotMissing` if any lacks a pair.

    Only the partition values (a handful of rows) come back to the driver.
    """
    rows = weekly_snapshot_pair(tables, as_of, weeks_back).collect()
    chosen = {r.table_name: ((r.prev_year, r.prev_week), (r.cur_year, r.cur_week)) for r in rows}
    missing = sorted(set(tables) - set(chosen))
    if missing:
        raise SnapshotMissing(f"no two weekly snapshots among {candidate_weeks(as_of, weeks_back)} for: {missing}")
    return chosen


def in_week(df: DataFrame, week: Week) -> DataFrame:
    """Rows of one ISO week (a partition filter on a ``year=/week=`` layout)."""
    return df.filter((F.col("year") == week[0]) & (F.col("week") == week[1]))


def snapshot_days(as_of: dt.date, offsets: tuple[int, int] = (7, 6)) -> tuple[dt.date, dt.date]:
    """The earlier and later load day a daily run compares (as_of minus the offsets)."""
    return as_of - dt.timedelta(days=offsets[0]), as_of - dt.timedelta(days=offsets[1])


def loaded_on(df: DataFrame, day: dt.date, ts: str = "reg_date") -> DataFrame:
    """Rows whose load time falls on ``day`` (any time of day)."""
    return df.filter(day_range(ts, day))


def daily_snapshot_pair(series: DataFrame, as_of: dt.date, offsets: tuple[int, int] = (7, 6)) -> DataFrame:
    """Rows loaded on the earlier ('prev') or later ('cur') day, all columns, repeats kept."""
    prev_day, cur_day = snapshot_days(as_of, offsets)
    prev = loaded_on(series, prev_day).select(F.lit("prev").alias("snapshot"), "*")
    cur = loaded_on(series, cur_day).select(F.lit("cur").alias("snapshot"), "*")
    return prev.unionByName(cur)


def daily_folder_pairs(spark: SparkSession, store: str, names: Iterable[str], as_of: dt.date,
                       offsets: tuple[int, int] = (8, 7)) -> dict[str, DataFrame]:
    """Per feed, all rows of the two daily folders that a connected run compares, tagged 'prev' and 'cur'.

    Folders are ``<store>/<feed>/YYYY-MM-DD``; no other is read. A feed that lacks either gives no
    rows and is logged. Files that cannot be read raise.
    """
    days = dict(zip(("prev", "cur"), snapshot_days(as_of, offsets)))
    pairs = {}
    for name in names:
        try:
            prev, cur = [read_table_at(spark, f"{store.rstrip('/')}/{name}/{day.isoformat()}", name)
                         .select(F.lit(which).alias("snapshot"), "*") for which, day in days.items()]
            pairs[name] = prev.unionByName(cur)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            log.warning("%s lacks a daily folder of %s: %s", name, " and ".join(map(str, days.values())), e)
            empty = conform(spark.createDataFrame([], RAW_SCHEMAS[name]), name)
            pairs[name] = empty.select(F.lit("").alias("snapshot"), "*")
    return pairs


def require_days(tables: Mapping[str, DataFrame], days: Iterable[dt.date], ts: str = "reg_date") -> None:
    """Raise :class:`SnapshotMissing` unless every table has rows loaded on every day."""
    days = sorted(set(days))
    parts = []
    for name, df in tables.items():
        cond = F.lit(False)
        for d in days:
            cond = cond | day_range(ts, d)
        parts.append(df.filter(cond).select(F.lit(name).alias("table_name"), F.to_date(ts).alias("day")).distinct())
    found = parts[0]
    for p in parts[1:]:
        found = found.unionByName(p)
    have = {(r.table_name, r.day) for r in found.collect()}
    missing = [(n, d.isoformat()) for n in tables for d in days if (n, d) not in have]
    if missing:
        raise SnapshotMissing(f"daily snapshots missing: {missing}")


def snapshot_completeness(spark: SparkSession, weekly: Mapping[str, DataFrame], daily: Mapping[str, DataFrame],
                          weeks: Iterable[Week], days: Iterable[dt.date], ts: str = "reg_date") -> DataFrame:
    """Row count of every expected (table, period); 0 and ``present = false`` when absent.

    Weekly periods read 'YYYY-Www', daily periods 'YYYY-MM-DD'.
    """
    weeks, days = sorted(set(weeks)), sorted(set(days))
    expected = ([(n, f"{y:04d}-W{w:02d}") for n in weekly for (y, w) in weeks]
                + [(n, d.isoformat()) for n in daily for d in days])
    exp = spark.createDataFrame(expected, "table_name string, period string")
    parts = []
    for name, df in weekly.items():
        period = F.format_string("%04d-W%02d", F.col("year"), F.col("week"))
        parts.append(df.filter(_week_filter(weeks)).groupBy(period.alias("period")).count()
                     .select(F.lit(name).alias("table_name"), "period", F.col("count").alias("row_count")))
    for name, df in daily.items():
        cond = F.lit(False)
        for d in days:
            cond = cond | day_range(ts, d)
        period = F.date_format(F.to_date(ts), "yyyy-MM-dd")
        parts.append(df.filter(cond).groupBy(period.alias("period")).count()
                     .select(F.lit(name).alias("table_name"), "period", F.col("count").alias("row_count")))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return (exp.join(counts, ["table_name", "period"], "left")
            .select("table_name", "period", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
            .withColumn("present", F.col("row_count") > 0))
