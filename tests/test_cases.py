"""Hand-computed cases for the operators and models, on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings as hsettings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import header, line, money, table, utc
from ledgerloom.functions.columns import round_ratio, utc_month, wall_clock, local_month
from ledgerloom.operators.rows import drop_mirrored
from ledgerloom.plans import catalog, legacy, marts
from ledgerloom.plans import storefront as sf


def _catalog(spark, products, bundles=()):
    """products/bundles: (sku, item id, price)."""
    skus = [
        {"id": i, "name": s, "skuable_id": item, "skuable_type": "Product"}
        for i, (s, item, _) in enumerate(products, 1)
    ] + [
        {"id": 100 + i, "name": s, "skuable_id": item, "skuable_type": "Bundle"}
        for i, (s, item, _) in enumerate(bundles, 1)
    ]
    prods = [{"id": item, "name": f"P{sku}", "price": None if p is None else money(p)} for sku, item, p in products]
    bunds = [{"id": item, "name": f"Kit {sku}", "price": money(p)} for sku, item, p in bundles]
    s = table(spark, "catalog_skus", skus)
    p = table(spark, "catalog_products", prods)
    b = table(spark, "catalog_bundles", bunds)
    return s, catalog.catalog_items(s, p, b)


def _kit_model(spark, headers, lines, products, bundles):
    om = table(spark, "ordermaster", headers)
    ol = table(spark, "orderlines", lines)
    skus, items = _catalog(spark, products, bundles)
    h = legacy.order_headers(om)
    raw = legacy.catalog_lines(ol, skus, items)
    sale = legacy.sale_lines(raw, h)
    alloc = legacy.allocate_kits(sale)
    priced = legacy.priced_sale_lines(sale, alloc)
    return alloc, priced


def _rows(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


KIT_PRODUCTS = [("A", 1, "15.00"), ("B", 2, "20.00"), ("Z1", 3, "0"), ("Z2", 4, "0")]
KIT_BUNDLES = [("K", 10, "25.00")]


def test_time_assembly(spark):
    om = table(spark, "ordermaster", [header(1, bonus_period=202301, entry_date=dt.date(2023, 1, 2), entry_time=9301500)])
    r = legacy.order_headers(om).collect()[0]
    assert r["bonus_period"] == dt.date(2023, 1, 1)
    assert r["entered_at"] == dt.datetime(2023, 1, 2, 9, 30, 15)


def test_month_edge_local_versus_utc(spark):
    df = spark.createDataFrame([(utc(2023, 3, 1, 3, 0),)], "ts timestamp")
    r = df.select(
        wall_clock("ts", "America/Boise").alias("local"),
        local_month("ts", "America/Boise").alias("refund_month"),
        utc_month("ts").alias("order_month"),
    ).collect()[0]
    assert r["local"] == dt.datetime(2023, 2, 28, 20, 0)
    assert r["refund_month"] == dt.date(2023, 2, 1)
    assert r["order_month"] == dt.date(2023, 3, 1)


def test_kit_allocation_single(spark):
    lines = [
        line(1, 7, 1, "K", "25.00", flag_2="M"),
        line(2, 7, 2, "A", "15.00", kit_line=1, flag_2="C"),
        line(3, 7, 3, "B", "20.00", kit_line=2, flag_2="C"),
    ]
    alloc, priced = _kit_model(spark, [header(7)], lines, KIT_PRODUCTS, KIT_BUNDLES)
    got = _rows(alloc.where(~F.col("is_header")), "order_line_id", "share", "allocated_revenue_cents")
    assert got == {2: (Decimal("0.43"), Decimal("1071.43")), 3: (Decimal("0.57"), Decimal("1428.57"))}
    bd = _rows(priced, "order_line_id", "bundle_discount_cents", "subtotal_cents")
    assert bd == {2: (Decimal("428.57"), Decimal("1071.43")), 3: (Decimal("571.43"), Decimal("1428.57"))}


def test_kit_allocation_repeated_under_one_promo(spark):
    lines = [
        line(1, 7, 1, "K", "25.00", flag_2="M"),
        line(2, 7, 2, "A", "15.00", kit_line=1, flag_2="C"),
        line(3, 7, 3, "B", "20.00", kit_line=2, flag_2="C"),
        line(4, 7, 4, "K", "25.00", flag_2="M"),
        line(5, 7, 5, "A", "15.00", kit_line=1, flag_2="C"),
        line(6, 7, 6, "B", "20.00", kit_line=2, flag_2="C"),
    ]
    alloc, _ = _kit_model(spark, [header(7)], lines, KIT_PRODUCTS, KIT_BUNDLES)
    got = _rows(alloc.where(~F.col("is_header")), "order_line_id", "allocated_revenue_cents")
    assert got == {k: (Decimal(v),) for k, v in {2: "535.71", 3: "714.29", 5: "535.71", 6: "714.29"}.items()}


def test_kit_allocation_zero_weights(spark):
    lines = [
        line(1, 7, 1, "K", "25.00", flag_2="M"),
        line(2, 7, 2, "Z1", "0", kit_line=1, flag_2="C"),
        line(3, 7, 3, "Z2", "0", kit_line=2, flag_2="C"),
    ]
    alloc, _ = _kit_model(spark, [header(7)], lines, KIT_PRODUCTS, KIT_BUNDLES)
    got = _rows(alloc.where(~F.col("is_header")), "order_line_id", "allocated_revenue_cents")
    assert got == {2: (Decimal("0.00"),), 3: (Decimal("0.00"),)}


def test_stray_component_is_dropped_and_unpriced(spark):
    lines = [
        line(1, 7, 1, "K", "25.00", flag_2="M"),
        line(2, 7, 2, "A", "15.00", kit_line=1, flag_2="C"),
        line(3, 7, 4, "B", "20.00", kit_line=1, flag_2="C"),
    ]
    alloc, priced = _kit_model(spark, [header(7)], lines, KIT_PRODUCTS, KIT_BUNDLES)
    assert 3 not in _rows(alloc, "order_line_id", "sku")
    assert _rows(priced, "order_line_id", "subtotal_cents")[3] == (None,)


def test_value_priced_and_zero_headers(spark):
    products = KIT_PRODUCTS
    bundles = [("2836", 11, "9.00"), ("0", 12, "0")]
    lines = [
        line(1, 7, 1, "2836", "9.00", flag_2="P"),
        line(2, 7, 2, "A", "15.00", kit_line=1, flag_2="C"),
        line(3, 7, 3, "0", "5.00", flag_2="M"),
        line(4, 7, 4, "B", "20.00", kit_line=1, flag_2="C"),
    ]
    alloc, _ = _kit_model(spark, [header(7)], lines, products, bundles)
    got = _rows(alloc.where("is_header"), "order_line_id", "allocated_revenue_cents")
    assert got == {1: (Decimal("1500.00"),), 3: (Decimal("0.00"),)}
    parts = _rows(alloc.where("not is_header"), "order_line_id", "share", "allocated_revenue_cents")
    assert parts == {2: (Decimal("1.00"), Decimal("900.00")), 4: (Decimal("1.00"), Decimal("0.00"))}


def test_refund_statuses_and_filters(spark):
    rows = [header(n, total_invoice=money(100)) for n in (1, 2, 3, 4)]
    refunds = [(11, 2, "40"), (12, 3, "100"), (13, 4, "120")]
    rows += [
        header(r, order_source=904, original_order=o, total_invoice=money(a), order_status=5)
        for r, o, a in refunds
    ]
    rows += [header(5, total_invoice=money(50)), header(15, order_source=904, original_order=5, total_invoice=money(10), order_status=1)]
    h = legacy.order_headers(table(spark, "ordermaster", rows))
    net = _rows(legacy.netted_orders(h), "order_number", "financial_status", "total_order_amount_cents")
    assert net[1] == ("paid", Decimal("10000.00"))
    assert net[2] == ("partially_refunded", Decimal("6000.00"))
    assert net[3] == ("refunded", Decimal("0.00"))
    assert net[4] == ("paid", Decimal("-2000.00"))
    # A status-1 refund nets against its sale but is not a refund event.
    assert net[5] == ("partially_refunded", Decimal("4000.00"))
    events = _rows(legacy.refund_events(h), "refund_id", "order_id")
    assert 15 not in events and events[11] == (2,)


def test_mirror_removal(spark):
    legacy_df = spark.createDataFrame([(1,), (2,)], "order_number long")
    refs = spark.createDataFrame([("1",), (None,)], "legacy_reference string")
    kept = [r[0] for r in drop_mirrored(legacy_df, "order_number", refs, "legacy_reference").collect()]
    assert kept == [2]
    strict = drop_mirrored(legacy_df, "order_number", refs, "legacy_reference", null_aware=True)
    assert strict.count() == 0


def test_note_reference_parsing(spark):
    orders = table(
        spark,
        "store_orders",
        [
            {"id": 1, "note": "Imported\nPortal Order: S1\nLegacy Order:  1000036", "deleted": False},
            {"id": 2, "note": None, "deleted": False},
            {"id": 3, "note": "one line", "deleted": False},
        ],
    )
    refs = _rows(sf.legacy_references(orders), "order_id", "legacy_reference")
    assert refs == {1: ("1000036",), 2: (None,), 3: ("",)}


def test_order_children_counted_once(spark):
    orders = table(
        spark,
        "store_orders",
        [
            {
                "id": 1,
                "deleted": False,
                "test": False,
                "adjustments": [("shipping_refund", money(-5), money(-0.5)), ("restocking_fee", money(2), money(0.1))],
                "discount_codes": [("X", "fixed", money(3))],
                "shipping_lines": [(1, "Std", money(7), money(7), [money(0.4), money(0.1)])],
                "refunds": [],
                "tags": [],
                "metafields": [],
                "discount_applications": [],
                "note_attributes": "[]",
            }
        ],
    )
    lines = table(
        spark,
        "store_order_lines",
        [
            {"id": 10, "order_id": 1, "price": money(10), "quantity": 2, "total_discount": money(1), "tax_lines": [money(0.5), money(0.5)], "discount_allocations": []},
            {"id": 11, "order_id": 1, "price": money(5), "quantity": 1, "total_discount": money(0), "tax_lines": [money(0.2), money(0.1)], "discount_allocations": []},
        ],
    )
    txn = table(
        spark,
        "store_transactions",
        [
            {"id": 100, "order_id": 1, "amount": money(30), "kind": "sale", "status": "success"},
            {"id": 100, "order_id": 1, "amount": money(30), "kind": "sale", "status": "success"},
            {"id": 101, "order_id": 1, "amount": money(4), "kind": "refund", "status": "success"},
            {"id": 102, "order_id": 1, "amount": money(9), "kind": "sale", "status": "failure"},
        ],
    )
    out = sf.order_totals(orders, lines, txn).collect()
    assert len(out) == 1
    r = out[0]
    assert r["order_invoice_amount_cents"] == Decimal("3000.00")
    assert r["order_refund_amount_cents"] == Decimal("400.00")
    assert r["subtotal_amount_cents"] == Decimal("2400.00")
    assert r["sales_tax_amount_cents"] == Decimal("130.00")
    assert r["shipping_tax_amount_cents"] == Decimal("50.00")
    assert r["shipping_refund_cents"] == Decimal("500.00")
    assert r["order_adjustment_amount_cents"] == Decimal("200.00")
    assert r["total_discount_amount_cents"] == Decimal("300.00")


def _box_case(spark):
    products = table(
        spark,
        "store_products",
        [
            {"id": 1, "title": "Box", "tags": ["LoyaltyBox"], "variants": [(91, "Box", "900", money(29.99), 1)], "metafields": [], "deleted": False},
        ],
    )
    orders = table(
        spark,
        "store_orders",
        [
            {
                "id": 5,
                "deleted": False,
                "discount_applications": [(0, "Box - 900", "entitled", "line_item", "across")],
                "tags": [],
                "metafields": [],
                "refunds": [],
            }
        ],
    )
    lines = table(
        spark,
        "store_order_lines",
        [
            {"id": 50, "order_id": 5, "variant_id": 91, "sku": "900", "title": "Box", "price": money(29.99), "quantity": 1, "pre_tax_price": money(26.50), "total_discount": money(0), "tax_lines": [], "discount_allocations": []},
            {"id": 51, "order_id": 5, "sku": "A", "title": "A", "price": money(10), "quantity": 1, "pre_tax_price": money(0), "total_discount": money(10), "tax_lines": [], "discount_allocations": [(0, money(10))]},
            {"id": 52, "order_id": 5, "sku": "B", "title": "B", "price": money(30), "quantity": 1, "pre_tax_price": money(0), "total_discount": money(30), "tax_lines": [], "discount_allocations": [(0, money(30))]},
        ],
    )
    return lines, orders, products


def test_subscription_box_member_pricing(spark):
    lines, orders, products = _box_case(spark)
    priced = sf.priced_lines(lines, orders, products)
    got = _rows(priced, "order_line_id", "subtotal_cents", "pre_tax_cents", "bundle_discount_cents", "order_discount_cents")
    assert got == {
        51: (Decimal("750.00"), Decimal("675.00"), Decimal("250.00"), Decimal("75.00")),
        52: (Decimal("2250.00"), Decimal("2025.00"), Decimal("750.00"), Decimal("225.00")),
    }


def test_boxes_are_found_by_variant(spark):
    """A box line without an SKU is still dropped; its SKU on another variant is an ordinary line."""
    lines, orders, products = _box_case(spark)
    lines = lines.withColumn("sku", F.when(F.col("id") == 50, None).when(F.col("id") == 51, "900").otherwise(F.col("sku")))
    got = _rows(sf.priced_lines(lines, orders, products), "order_line_id", "subtotal_cents", "is_member")
    assert got == {51: (Decimal("1000.00"), False), 52: (Decimal("3000.00"), False)}


def test_only_explicit_discounts_across_lines_count(spark):
    kinds = [
        ("explicit", "line_item", "across"), ("all", "line_item", "across"),
        ("explicit", "shipping_line", "across"), ("explicit", "line_item", "each"), ("explicit", "line_item", "across"),
    ]
    orders = [{"id": 5, "discount_applications": [(i, f"Sale {i}", *k) for i, k in enumerate(kinds)]}]
    allocated = [(i, money(1 + i)) for i in range(5)] + [(0, money(1))]
    lines = [
        {"id": 1, "order_id": 5, "price": money(20), "quantity": 2, "pre_tax_price": money(30), "discount_allocations": allocated},
        {"id": 2, "order_id": 6, "price": money(20), "quantity": 1, "pre_tax_price": money(19), "discount_allocations": allocated},
    ]
    tables = (table(spark, "store_order_lines", lines), table(spark, "store_orders", orders), table(spark, "store_products", []))
    got = _rows(sf.priced_lines(*tables), "order_line_id", "bundle_discount_cents", "subtotal_cents", "order_discount_cents")
    assert got == {
        1: (Decimal("600.00"), Decimal("3400.00"), Decimal("400.00")),
        2: (Decimal("0.00"), Decimal("2000.00"), Decimal("100.00")),
    }


def test_storefront_bundle_purchase(spark):
    props = (
        '[{"name": "_bundle", "value": "Trio"}, {"name": "_price", "value": "$30.00"},'
        ' {"name": "_bundle_key", "value": "a1"}, {"name": "_qty", "value": "2"},'
        ' {"name": "_skus", "value": "B,A"}]'
    )
    facts = marts.storefront_line_facts(
        spark.createDataFrame(
            [(1, 9, "B", props, None)],
            "order_line_id long, order_id long, sku string, properties string, boxes array<struct<"
            "box_line_id:bigint,box_sku:string,box_order_id:bigint,box_title:string,box_quantity:int,"
            "box_price_cents:decimal(38,2),box_pre_tax_cents:decimal(38,2)>>",
        )
    )
    lines = facts.select(
        F.lit("storefront").alias("order_source"),
        "order_id",
        "order_line_id",
        "sku",
        F.lit("B").alias("product_name"),
        F.lit(1).alias("quantity"),
        F.lit(None).cast("decimal(38,2)").alias("price_cents"),
        F.lit(None).cast("decimal(38,2)").alias("pre_tax_cents"),
        "bundle_properties",
        F.lit(None).cast("string").alias("bundle_line_kind"),
    )
    orders = spark.createDataFrame(
        [("storefront", 9, None, utc(2023, 1, 1), None)],
        "order_source string, order_id long, buyer_status string, created_at timestamp, bonus_period date",
    )
    empty_alloc = spark.createDataFrame(
        [],
        "order_number long, order_line_id long, is_header boolean, weight_cents decimal(38,2), header_line_id long,"
        " sku string, product_name string, quantity_ordered int, retail_amount_cents decimal(38,2)",
    )
    out = marts.bundle_purchases(lines, empty_alloc, orders).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["price_cents"], r["pre_tax_cents"], r["component_skus"]) == (Decimal("3000.00"), Decimal("6000.00"), ["A", "B"])


def test_host_credit_patterns(spark):
    d = spark.createDataFrame(
        [("storefront", 1, c, Decimal("1.00")) for c in ("POP10", "GIFTS", "pop10")],
        "order_source string, order_id long, order_discount_code string, discount_amount_cents decimal(38,2)",
    )
    none = spark.createDataFrame([], "order_id long, credit_amount_cents decimal(38,2)")
    codes = sorted(r[0] for r in marts.host_credits(d, none).select("host_credit_code").collect())
    assert codes == ["GIFTS", "POP10"]


@hsettings(max_examples=60, deadline=None)
@given(
    st.integers(min_value=-10**12, max_value=10**12),
    st.integers(min_value=1, max_value=10**9),
)
def test_round_ratio_is_exact_half_up(spark, num, den):
    r = spark.range(1).select(round_ratio(F.lit(num), F.lit(den)).alias("r")).collect()[0]["r"]
    q = Decimal(num) / Decimal(den)
    from decimal import ROUND_HALF_UP, localcontext

    with localcontext() as ctx:
        ctx.prec = 60
        want = (Decimal(num) * 100 / Decimal(den)).quantize(Decimal(1), rounding=ROUND_HALF_UP) / 100
    assert r == want, (num, den, q)
