"""Running the two scoring jobs end to end: check inputs, report, publish.

Both runners fail before any scoring work when a feed lacks a snapshot,
checkpoint the account-grain metrics (the only pass over the posts) so the
audit, the funnel, the scaling and the write never rerun the post-level plan,
log the funnel and the audit, and publish to the score table under (as_of, job).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from creatorlens.plans import reports as R
from creatorlens.plans.connected import ConnectedRun
from creatorlens.plans.public import PublicRun
from creatorlens.schemas import CONNECTED_METRICS, CONNECTED_SCORE_COLUMNS, PUBLIC_METRICS, PUBLIC_SCORE_COLUMNS
from creatorlens.session import cut_lineage, work_dir
from creatorlens.sinks import publish_scores, read_scores
from creatorlens.sources.tables import CreatorTables

log = logging.getLogger("creatorlens.jobs")

SCORE_TABLE = "creator_scores"


def score_table_path(spark: SparkSession, root: str) -> str:
    """The score table of the feeds below ``root``, in the session's shared folder."""
    return f"{work_dir(spark)}/{SCORE_TABLE}/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


@dataclass
class JobReport:
    job: str
    as_of: dt.date
    snapshots: dict
    funnel: dict = field(default_factory=dict)
    metric_audit: list = field(default_factory=list)


def _checkpoint_metrics(run, job: str, metrics) -> list:
    """Cut lineage at the account-grain metrics (one pass over the posts), then audit them in one aggregate."""
    run.account_metrics = cut_lineage(run.account_metrics, f"{job}_account_metrics")
    return [r.asDict() for r in R.audit_metrics(job, run.account_metrics, metrics).collect()]


def _observe_funnel(run) -> dict[str, Observation]:
    """Attach row counters to the scorecard, the member join and the label join.

    The counters are filled while the publishing write runs, so the funnel
    costs no extra pass. Each of these frames holds one row per account.
    """
    obs = {k: Observation(k) for k in ("scored", "before_labels", "after_labels")}
    run.scorecard = run.scorecard.observe(obs["scored"], F.count(F.lit(1)).alias("rows"))
    run.with_interest = run.with_interest.observe(obs["before_labels"], F.count(F.lit(1)).alias("rows"))
    run.enriched = run.enriched.observe(obs["after_labels"], F.count(F.lit(1)).alias("rows"))
    return obs


def _funnel(obs: dict[str, Observation]) -> dict:
    return {k: o.get.get("rows", 0) for k, o in obs.items()}


def run_public_job(spark: SparkSession, root: str, as_of: dt.date, table_path: str | None = None,
                   weeks_back: int = 2, tables: CreatorTables | None = None, job: str = "public",
                   members_only: bool = True) -> tuple[DataFrame, JobReport]:
    """Score not-connected creators and publish them under ``job``; ``tables`` may replace the feeds below ``root``."""
    run = PublicRun.for_date(tables or CreatorTables(spark, root), as_of, weeks_back, members_only=members_only)
    report = JobReport(job, as_of, {k: list(v) for k, v in run.weeks.items()})
    report.metric_audit = _checkpoint_metrics(run, job, PUBLIC_METRICS)
    obs = _observe_funnel(run)
    path = table_path or score_table_path(spark, root)
    publish_scores(run.scores, path, as_of, job)
    report.funnel = _funnel(obs)
    log.info("%s job %s: snapshots %s funnel %s audit %s", job, as_of, report.snapshots, report.funnel,
             report.metric_audit)
    return read_scores(spark, path, [(as_of, job)]).select(*PUBLIC_SCORE_COLUMNS), report


def run_connected_job(spark: SparkSession, root: str, as_of: dt.date,
                      table_path: str | None = None) -> tuple[DataFrame, JobReport]:
    run = ConnectedRun.for_date(CreatorTables(spark, root), as_of)
    report = JobReport("connected", as_of, {"prev_day": run.prev_day, "cur_day": run.cur_day})
    report.metric_audit = _checkpoint_metrics(run, "connected", CONNECTED_METRICS)
    obs = _observe_funnel(run)
    path = table_path or score_table_path(spark, root)
    publish_scores(run.scores, path, as_of, "connected")
    report.funnel = _funnel(obs)
    log.info("connected job %s: snapshots %s funnel %s audit %s", as_of, report.snapshots, report.funnel,
             report.metric_audit)
    return read_scores(spark, path, [(as_of, "connected")]).select(*CONNECTED_SCORE_COLUMNS), report
