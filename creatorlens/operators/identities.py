"""One identity for the accounts, handles and shop members of the same creator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.functions.columns import non_empty
from creatorlens.operators.graph import connected_components
from creatorlens.operators.members import resolve_handles
from creatorlens.session import cut_lineage

# Records are texts that begin with their kind. Accounts sort first, so the least record of a creator is an account.
KINDS = {"a": "account", "h": "handle", "m": "member"}


def _record(kind: str, column: str) -> Column:
    value = F.col(column).cast("string")
    return F.when(non_empty(value), F.concat(F.lit(kind), value))


def creator_identities(sightings: DataFrame, members: DataFrame) -> DataFrame:
    """The creator of every account, handle and member: record_type, record_id, creator_id.

    ``sightings`` (acnt_id, acnt_nm) shows under which handles accounts were seen. A member belongs to the account it
    connected and to the handle it typed, if these were seen. All records joined by a chain of such links are one creator,
    named by the smallest account id in text order. Null and empty values link nothing; members without a link are
    left out.
    """
    seen = cut_lineage(sightings.select(_record("a", "acnt_id").alias("account"), _record("h", "acnt_nm").alias("handle"))
                       .distinct(), "sightings")
    records = cut_lineage(seen.select(F.explode(F.array("account", "handle")).alias("node"))
                          .filter("node IS NOT NULL").distinct(), "records")
    typed = resolve_handles(members).select(_record("m", "uid").alias("u"), _record("h", "handle").alias("v"))
    connected = members.select(_record("m", "uid").alias("u"), _record("a", "ig_user_id").alias("v"))
    named = (typed.unionByName(connected).filter("u IS NOT NULL")
             .join(records.withColumnRenamed("node", "v"), "v", "left_semi"))
    links = cut_lineage(named.select("u", "v").unionByName(
        seen.select(F.col("handle").alias("u"), F.col("account").alias("v")).dropna()), "identity_links")
    nodes = records.unionByName(links.filter(F.col("u").startswith("m")).select(F.col("u").alias("node")).distinct())
    found = nodes.join(connected_components(links), "node", "left")
    kind = F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair])
    value = lambda c: F.substr(c, F.lit(2))
    return found.select(kind[F.substring("node", 1, 1)].alias("record_type"), value(F.col("node")).alias("record_id"),
                        value(F.coalesce("component", "node")).alias("creator_id"))
