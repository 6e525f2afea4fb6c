"""Stacking in-house and external copies of the public feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.schemas import PUBLIC_FEEDS, RAW_SCHEMAS
from creatorlens.sources.tables import CreatorTables, conform


def union_feeds(frames: Mapping[str, DataFrame]) -> DataFrame:
    """UNION ALL by column name of several copies of a feed, tagged with the feed they came from.

    Columns missing from a copy are NULL there.
    """
    items = list(frames.items())
    if not items:
        raise ValueError("no feeds to stack")
    out = items[0][1].withColumn("feed", F.lit(items[0][0]))
    for name, df in items[1:]:
        out = out.unionByName(df.withColumn("feed", F.lit(name)), allowMissingColumns=True)
    return out


class StackedTables(CreatorTables):
    """The creator tables below ``root``, with the public feeds stacked from several copies.

    ``copies`` gives, per copy (e.g. in-house and external), its tables by name. A
    copy may lack some of the feeds; a feed that no copy has is read from ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, copies: Mapping[str, Mapping[str, DataFrame]]):
        super().__init__(spark, root)
        self.copies = copies

    def table(self, name: str) -> DataFrame:
        frames = {copy: conform(tables[name], name) for copy, tables in self.copies.items() if name in tables}
        if name not in PUBLIC_FEEDS or not frames:
            return super().table(name)
        stacked = union_feeds(frames)
        # Ties between rows are broken by column after column, so their order must not depend on the first copy.
        return stacked.select(*[c for c in RAW_SCHEMAS[name].fieldNames() if c in stacked.columns], "feed")
