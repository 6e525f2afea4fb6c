"""Reading daily folders and stacked copies of feeds."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from creatorlens.plans import queries as Q
from creatorlens.schemas import PUBLIC_FEEDS
from creatorlens.sources.feeds import StackedTables
from creatorlens.sources.snapshots import daily_folder_pairs
from creatorlens.sources.tables import read_daily_folders, read_raw, read_table
from frames import data_dir, normalized, spark_rows


def test_daily_folders_round_trip(spark, scratch_dir):
    root = data_dir("sf0.001")
    src = read_raw(spark, root, "post_insights")
    days = [dt.date(2025, 1, 1), dt.date(2025, 1, 2)]
    for d in days:
        (src.filter(F.to_date("reg_date") == F.lit(d)).write.mode("overwrite")
         .parquet(os.path.join(scratch_dir, "post_insights", d.isoformat())))
    back = read_daily_folders(spark, scratch_dir, "post_insights", days)
    want = read_table(spark, root, "post_insights").filter(F.to_date("reg_date").isin(*days))
    assert back.count() == want.count() > 0
    assert back.filter(F.to_date("reg_date") != F.col("load_date")).count() == 0


def test_copies_of_public_feeds_are_stacked_by_name(spark):
    root = data_dir("sf0.001")
    plain = {name: read_table(spark, root, name) for name in PUBLIC_FEEDS}
    own = lambda df: F.pmod(F.xxhash64(*df.columns), F.lit(3)) == 0
    copies = {"in_house": {n: df.filter(own(df)) for n, df in plain.items()},
              "external": {n: df.filter(~own(df)).select(*reversed(df.columns)).withColumn("vendor", F.lit("x"))
                           for n, df in plain.items()}}
    profiles = StackedTables(spark, root, copies).profiles
    assert {r.feed for r in profiles.select("feed").distinct().collect()} == {"in_house", "external"}
    assert profiles.filter((F.col("feed") == "in_house") & F.col("vendor").isNotNull()).count() == 0
    got, want = Q.scorecard_of_copies(spark, root, copies), Q.public_scorecard(spark, root)
    assert normalized(spark_rows(got)) == normalized(spark_rows(want)) != []


def test_pairs_of_daily_folders(spark, scratch_dir):
    root = data_dir("sf0.001")
    flows = read_raw(spark, root, "follow_flows")
    for name, days in (("follow_flows", (1, 2, 3)), ("profile_insights", (1,))):
        for d in days:
            read_raw(spark, root, name).limit(d).write.parquet(f"{scratch_dir}/{name}/2025-01-0{d}")
    found = daily_folder_pairs(spark, scratch_dir, ["follow_flows", "profile_insights"], dt.date(2025, 1, 9))
    assert sorted(r.snapshot for r in found["follow_flows"].collect()) == ["cur", "cur", "prev"]
    assert found["follow_flows"].columns == ["snapshot", *flows.columns]
    assert found["profile_insights"].count() == 0  # its second folder is missing
    with open(f"{scratch_dir}/follow_flows/2025-01-02/part-broken.parquet", "w") as f:
        f.write("not a Parquet file")  # corrupted on purpose
    with pytest.raises(Exception, match="part-broken"):
        daily_folder_pairs(spark, scratch_dir, ["follow_flows"], dt.date(2025, 1, 9))["follow_flows"].collect()
