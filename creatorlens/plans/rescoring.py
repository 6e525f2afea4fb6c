"""Keeping published public scores right when like and comment counts arrive late or are corrected.

Scores are relative to peers, so one corrected count can move a whole peer group, but no other. The score table
here is kept by peer group: an update recomputes the accounts whose posts have new counts, finds the groups in which an
unscaled metric moved, and stores those groups anew. What is stored for the others is neither read nor written.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.plans.common import PEER_GROUP, scale_peers
from creatorlens.plans.public import PublicRun
from creatorlens.schemas import PUBLIC_METRICS
from creatorlens.session import cut_lineage
from creatorlens.sources.tables import CreatorTables

log = logging.getLogger("creatorlens.rescoring")

RAW = {m: f"raw_{m}" for m in PUBLIC_METRICS}
GROUPS_SCHEMA = "main_category string, influencer_scale_type string, run string, version long"


class PeerScoreTable:
    """Scores with their unscaled metrics, stored by peer group below ``path``.

    Every write adds a folder ``run=...`` with whole groups and then, in ``<path>_groups``, says that these
    groups are now found there. Readers see an update at once or not at all, and older versions stay readable.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def write(self, raw: DataFrame, groups: DataFrame, version: int) -> None:
        """Scale ``raw`` (unscaled metrics) within its peer groups; ``groups`` without rows are emptied."""
        run = uuid.uuid4().hex
        rows = scale_peers(raw.withColumns({r: F.col(m) for m, r in RAW.items()}), PUBLIC_METRICS)
        rows.select("acnt_id", *PEER_GROUP, *PUBLIC_METRICS, *RAW.values()).write.parquet(f"{self.path}/run={run}")
        (groups.select(*PEER_GROUP, F.lit(run).alias("run"), F.lit(version).cast("long").alias("version"))
         .write.mode("append").parquet(f"{self.path}_groups"))

    def versions(self) -> int:
        """The number of the newest version."""
        return self.spark.read.schema(GROUPS_SCHEMA).parquet(f"{self.path}_groups").agg(F.max("version")).first()[0] or 0

    def groups(self, version: int | None = None) -> DataFrame:
        """The run that holds each peer group, as of ``version`` or now."""
        groups = self.spark.read.schema(GROUPS_SCHEMA).parquet(f"{self.path}_groups")
        if version is not None:
            groups = groups.filter(F.col("version") <= version)
        return groups.groupBy(*PEER_GROUP).agg(F.max_by("run", "version").alias("run"))

    def read(self, version: int | None = None) -> DataFrame:
        """The scores as they were after ``version``, by default the newest; only folders in use are read."""
        newest = F.broadcast(self.groups(version))  # one row per peer group
        return self.spark.read.parquet(self.path).join(newest, [*PEER_GROUP, "run"]).drop("run")


def counts_known(loads: DataFrame, first: dt.date, last: dt.date, before: dt.datetime | None = None) -> DataFrame:
    """The counts of each post as known ``before`` a time: of its latest day from ``first`` to ``last`` the latest load."""
    rows = loads.filter(F.col("base_ymd").between(F.lit(first), F.lit(last)))
    if before is not None:
        rows = rows.filter(F.col("reg_date") < F.lit(before).cast("timestamp_ntz"))
    best = F.max(F.struct("base_ymd", "reg_date", "like_cnt", "cmnt_cnt")).alias("best")
    return rows.groupBy("media_id").agg(best).select("media_id", "best.like_cnt", "best.cmnt_cnt")


def _raw_scores(run: PublicRun) -> DataFrame:
    return run.enriched.select("acnt_id", *PEER_GROUP, *PUBLIC_METRICS)


class Rescoring:
    """The public job over counts that arrive in loads (media_id, base_ymd, like_cnt, cmnt_cnt, reg_date)."""

    def __init__(self, tables: CreatorTables, as_of: dt.date, table: PeerScoreTable, weeks_back: int = 2):
        self.tables, self.as_of, self.table, self.weeks_back = tables, as_of, table, weeks_back

    def _run(self, counts: DataFrame, only: DataFrame | None = None) -> PublicRun:
        return PublicRun.for_date(self.tables, self.as_of, self.weeks_back, counts=counts, only=only)

    def _counts(self, loads: DataFrame, before: dt.datetime | None) -> DataFrame:
        monday = self.as_of - dt.timedelta(days=self.as_of.weekday())  # the week that the run scores
        return counts_known(loads, monday, monday + dt.timedelta(days=6), before)

    def publish(self, before: dt.datetime | None = None) -> None:
        """Score everyone with the counts loaded ``before`` a time and store all peer groups."""
        raw = cut_lineage(_raw_scores(self._run(self._counts(self.tables.count_loads, before))), "raw_scores")
        self.table.write(raw, raw.select(*PEER_GROUP).distinct(), 1)

    def update(self, since: dt.datetime, before: dt.datetime | None = None) -> dict:
        """Take in the loads from ``since`` on; the table then equals one published with all loads.

        Returns, and logs, how many accounts had new counts and how many peer groups were stored anew. A repeated update
        finds every metric as it is stored and writes nothing.
        """
        loads = self.tables.count_loads
        late = loads.filter(F.col("reg_date") >= F.lit(since).cast("timestamp_ntz")).select("media_id").distinct()
        loads = cut_lineage(loads.join(late, "media_id", "left_semi"), "late_counts")
        known, now = self._counts(loads, since), self._counts(loads, before)
        changed = now.join(known.withColumnRenamed("like_cnt", "_like").withColumnRenamed("cmnt_cnt", "_cmnt")
                           .withColumn("_old", F.lit(True)), "media_id", "left").filter(
            F.col("_old").isNull() | ~F.col("like_cnt").eqNullSafe(F.col("_like")) | ~F.col("cmnt_cnt").eqNullSafe(F.col("_cmnt")))
        accounts = cut_lineage(self.tables.posts.join(changed, "media_id", "left_semi").select("acnt_id").distinct(), "accounts")

        fresh = cut_lineage(_raw_scores(self._run(self._counts(self.tables.count_loads, before), accounts)), "raw_scores")
        stored = self.table.read().select("acnt_id", *PEER_GROUP, *[F.col(r).alias(m) for m, r in RAW.items()])
        theirs = stored.join(accounts, "acnt_id", "left_semi")
        moved = fresh.exceptAll(theirs).unionByName(theirs.exceptAll(fresh))
        groups = cut_lineage(moved.select(*PEER_GROUP).distinct(), "peer_groups")
        report = {"accounts": accounts.count(), "groups": groups.count()}
        if report["groups"]:
            rows = stored.join(accounts, "acnt_id", "left_anti").unionByName(fresh)
            self.table.write(rows.join(F.broadcast(groups), list(PEER_GROUP), "left_semi"), groups, self.table.versions() + 1)
        log.info("late counts of %(accounts)s accounts moved %(groups)s peer groups", report)
        return report


def score_changes(before: DataFrame, after: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Per account in either table whether it was added, removed, changed by more than ``tolerance`` or is the same."""
    old = before.select("acnt_id", F.struct(*PEER_GROUP, *PUBLIC_METRICS).alias("old"))
    new = after.select("acnt_id", F.struct(*PEER_GROUP, *PUBLIC_METRICS).alias("new"))
    moved = F.lit(False)
    for m in PUBLIC_METRICS:
        moved = moved | (F.abs(F.col(f"new.{m}") - F.col(f"old.{m}")) > tolerance)
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(moved, "changed")
              .otherwise("same"))
    return old.join(new, "acnt_id", "full").select(
        "acnt_id", change.alias("change"), *[F.coalesce(f"new.{c}", f"old.{c}").alias(c) for c in PEER_GROUP],
        *[F.col(f"new.{m}").alias(m) for m in PUBLIC_METRICS])
