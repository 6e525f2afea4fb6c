"""Identities across renames, sign-ups and typed handles. All names are made up for the tests."""

from creatorlens.operators.graph import connected_components
from creatorlens.operators.identities import creator_identities

MEMBERS = "uid long, user_id string, ig_user_id string, add1 string, add1_connected string"


def found(spark, sightings, members):
    rows = creator_identities(spark.createDataFrame(sightings, "acnt_id string, acnt_nm string"),
                              spark.createDataFrame(members, MEMBERS)).collect()
    assert len({r[:2] for r in rows}) == len(rows)
    return {(r.record_type, r.record_id): r.creator_id for r in rows}


def test_renames_and_typed_urls_are_one_creator(spark):
    seen = [("7", "ann"), ("7", "ann_kr"), ("7", "ann"), ("8", "bob"), ("9", None), ("10", "")]
    members = [(1, "u1", None, "ann", "n"), (2, "u2", "", "instagram.com/ann_kr/", "n"), (3, "u3", "8", None, "y"),
               (4, "u4", "404", "nobody", "n"), (5, "u5", None, "", "n"), (6, "u6", None, None, "n")]
    assert found(spark, seen, members) == {
        ("account", "7"): "7", ("handle", "ann"): "7", ("handle", "ann_kr"): "7", ("member", "1"): "7", ("member", "2"): "7",
        ("account", "8"): "8", ("handle", "bob"): "8", ("member", "3"): "8", ("account", "9"): "9", ("account", "10"): "10"}
    assert found(spark, [], members) == {}


def test_long_chains_and_a_very_popular_handle(spark):
    chain = [(str(1000 + i), f"name{i + step}") for i in range(120) for step in (0, 1)]
    members = [(i, f"u{i}", None, "everyone", "n") for i in range(3000)] + [(9999, "both", "1060", "everyone", "y")]
    got = found(spark, chain + [("5000", "everyone")], members)
    assert len(got) == 120 + 121 + 2 + 3001 and set(got.values()) == {"1000"}


def test_components_of_text_nodes(spark):
    links = spark.createDataFrame([("b", "a"), ("c", "b"), ("y", "x"), ("x", "x")], "u string, v string")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {"b": "a", "c": "a", "y": "x"}
