"""Unit cases for the reusable table operators, on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import utc
from ledgerloom.operators import transforms as T
from ledgerloom.operators.precedence import merge_by_precedence
from ledgerloom.operators.rows import live_rows, union_sources


def test_live_rows_drops_null_and_true(spark):
    df = spark.createDataFrame([(1, False), (2, True), (3, None)], "id int, deleted boolean")
    assert [r.id for r in live_rows(df).collect()] == [1]


def test_normalize_money_and_assemble_times(spark):
    df = spark.createDataFrame(
        [(Decimal("12.34"), dt.date(2023, 1, 2), 9301500, 202301), (None, dt.date(2023, 1, 2), 25000000, 202313)],
        "price decimal(18,2), d date, t int, p int",
    )
    out = T.assemble_times(T.normalize_money(df, {"price": "price_cents"}), {"at": ("d", "t")}, ("p", "period")).collect()
    assert out[0]["price_cents"] == Decimal("1234.00") and out[1]["price_cents"] is None
    assert out[0]["at"] == dt.datetime(2023, 1, 2, 9, 30, 15) and out[1]["at"] is None
    assert out[0]["period"] == dt.date(2023, 1, 1) and out[1]["period"] is None


def test_localize_times(spark):
    df = spark.createDataFrame([(utc(2023, 3, 1, 3, 0),)], "ts timestamp")
    r = T.localize_times(df, {"ts": "local"}, "America/Boise", month="m").collect()[0]
    assert r["local"] == dt.datetime(2023, 2, 28, 20, 0) and r["m"] == dt.date(2023, 2, 1)


def test_union_sources_labels_and_fills(spark):
    a = spark.createDataFrame([(1, "x")], "id long, only_a string")
    b = spark.createDataFrame([(2,)], "id long")
    out = {r["id"]: (r["order_source"], r["only_a"]) for r in union_sources({"a": a, "b": b}).collect()}
    assert out == {1: ("a", "x"), 2: ("b", None)}


def test_pivot_attributes_greatest_wins(spark):
    eav = spark.createDataFrame(
        [(1, "LegacyID", "7"), (1, "LegacyID", "9"), (1, "MentorID", "3"), (2, "Other", "x")],
        "owner long, key string, value string",
    )
    got = {r["owner"]: (r["LegacyID"], r["MentorID"]) for r in T.pivot_attributes(eav, "owner", ["LegacyID", "MentorID"]).collect()}
    assert got == {1: ("9", "3"), 2: (None, None)}


def test_rollup_children_without_fan_out(spark):
    parent = spark.createDataFrame([(1,), (2,)], "order_id long")
    child = spark.createDataFrame(
        [(1, "a", Decimal("1.00")), (1, "b", Decimal("2.00")), (1, "a", Decimal("4.00"))],
        "order_id long, kind string, amount decimal(18,2)",
    )
    out = T.rollup_children(parent, child, "order_id", {"a_sum": F.when(F.col("kind") == "a", F.col("amount"))})
    got = {r["order_id"]: r["a_sum"] for r in out.collect()}
    assert got == {1: Decimal("5.00"), 2: Decimal("0.00")}


def test_collect_tags_and_prefixed_tags(spark):
    df = spark.createDataFrame(
        [(["Enrollment Order", "Pop-Up Code", "Enrollment Order", "subscription first order"],)],
        "tags array<string>",
    )
    r = T.collect_tags(df, "tags", [("Enrollment Order", "Enrollment_Order")], {"pop": "Pop-Up Code"}).collect()[0]
    assert r["tags"] == ["Enrollment_Order"] and r["pop"] is True
    t = spark.createDataFrame([(["site: anna", "PARTNER_SITE:  zed", "free text"],)], "tags array<string>")
    r = T.extract_prefixed_tags(t, "tags", {"site": "site", "partner": "partner_site"}).collect()[0]
    # A partner_site tag also matches site:, and the greatest capture wins.
    assert (r["site"], r["partner"]) == ("zed", "zed")


def test_extract_attributes_any_key_order_and_case(spark):
    df = spark.createDataFrame(
        [('[{"value": "P1", "name": "partyid"}, {"name": "HostID", "value": "h"}]',), ("[]",)], "na string"
    )
    got = [(r["party"], r["host"], r["sponsor"]) for r in T.extract_attributes(
        df, "na", {"party": "PartyID", "host": "HostID", "sponsor": "SponsorID"}).collect()]
    assert got == [("P1", "h", "NONE"), ("NONE", "NONE", "NONE")]


def test_extract_note_references(spark):
    df = spark.createDataFrame([("x\nPortal: S1\nLegacy Order:  77",), (None,), ("one",)], "note string")
    got = [(r["p"], r["l"]) for r in T.extract_note_references(df, "note", {"p": 2, "l": 3}).collect()]
    assert got == [(" S1", "  77"), (None, None), ("", "")]


def test_assign_bundle_headers_carries_last_header(spark):
    lines = spark.createDataFrame(
        [(1, 1, "K1", True), (1, 2, "a", False), (1, 3, "K2", True), (1, 4, "b", False), (2, 1, "c", False)],
        "order long, line int, sku string, header boolean",
    )
    out = T.assign_bundle_headers(lines, "order", "line", "header", {"header_sku": "sku"})
    got = {(r["order"], r["line"]): r["header_sku"] for r in out.collect()}
    assert got[(1, 2)] == "K1" and got[(1, 4)] == "K2" and got[(2, 1)] is None and got[(1, 1)] is None


@pytest.mark.parametrize("small_groups", [False, True])
def test_allocate_pro_rata_exact_and_zero_groups(spark, small_groups):
    df = spark.createDataFrame(
        [("g", Decimal("1500"), Decimal("2500")), ("g", Decimal("2000"), Decimal("2500")),
         ("z", Decimal("0"), Decimal("100")), ("z", None, Decimal("100"))],
        "grp string, w decimal(38,2), total decimal(38,2)",
    )
    out = T.allocate_pro_rata(df, ["grp"], "w", {"alloc": "total"}, share="share", small_groups=small_groups)
    got = sorted((r["grp"], r["alloc"], r["share"]) for r in out.collect())
    assert got == [
        ("g", Decimal("1071.43"), Decimal("0.43")),
        ("g", Decimal("1428.57"), Decimal("0.57")),
        ("z", Decimal("0.00"), Decimal("0.00")),
        ("z", Decimal("0.00"), Decimal("0.00")),
    ]


def test_classify_orders(spark):
    df = spark.createDataFrame(
        [(903, 1, True, Decimal("0")), (905, 9, True, Decimal("5")), (915, 5, False, Decimal("5"))],
        "src int, status int, refunded boolean, total decimal(38,2)",
    )
    out = T.classify_orders(
        df, source="src", status="status", refunded=F.col("refunded"), total="total",
        tag_map=[(903, "Subscription_Order"), (905, "Enrollment_Order")], unfulfilled=1, cancelled=9, pop_up=915,
    ).collect()
    assert [(r["financial_status"], r["fulfillment_status"], r["order_tags"], r["redeemed_pop_up_reward"]) for r in out] == [
        ("refunded", "unfulfilled", ["Subscription_Order"], False),
        ("partially_refunded", "cancelled", ["Enrollment_Order"], False),
        ("paid", None, [], True),
    ]


def test_merge_by_precedence(spark):
    df = spark.createDataFrame([(None, 2), (1, 3)], "a long, b long")
    assert [r["x"] for r in merge_by_precedence(df, {"x": ["a", "b"]}).collect()] == [2, 1]
