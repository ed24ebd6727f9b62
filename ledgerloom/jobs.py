"""Published jobs: each takes a session and the folder of raw tables and returns one table.

A job reads the raw tables it needs with their declared schemas, composes the plans of
``ledgerloom.plans`` and projects the published columns. Nothing is collected to the driver;
the caller decides whether to write, show or count the result.
"""

from __future__ import annotations

import functools
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators.rows import live_rows, not_true
from .plans import analytics, audits, catalog, erasure, history, identity, incremental, legacy, mart_checks
from .plans import marts, models, order_times
from .plans import recommendations, refresh, sponsors
from .plans import storefront as sf
from .session import checkpoint_dir
from .settings import DEFAULT, Settings
from .sources import Sources, validation
from .sources.schemas import CHANGE_FEEDS, SCHEMAS
from .sources.sinks import publish_view, read_or_create_marker, write_mart
from .streaming import alerts
from .streaming import queries as stream_queries


# ---------------------------------------------------------------------------- shared inputs


class Model:
    """Intermediate tables of one run over one root, built lazily and shared between jobs."""

    def __init__(self, spark: SparkSession, root: str, settings: Settings = DEFAULT):
        self.src = Sources(spark, root)
        self.spark = spark
        self.settings = settings
        self._memo: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    # legacy
    @property
    def headers(self) -> DataFrame:
        return self._get("headers", lambda: legacy.order_headers(self.src.ordermaster))

    @property
    def items(self) -> DataFrame:
        return self._get(
            "items",
            lambda: catalog.catalog_items(
                self.src.catalog_skus, self.src.catalog_products, self.src.catalog_bundles
            ),
        )

    @property
    def netted(self) -> DataFrame:
        return self._get("netted", lambda: legacy.netted_orders(self.headers, self.settings))

    @property
    def catalog_lines(self) -> DataFrame:
        return self._get(
            "catalog_lines",
            lambda: legacy.catalog_lines(
                self.src.orderlines, self.src.catalog_skus, self.items, self.settings
            ),
        )

    @property
    def raw_lines(self) -> DataFrame:
        return self._get(
            "raw_lines", lambda: legacy.raw_lines(self.catalog_lines, self.headers, self.settings)
        )

    @property
    def sale_lines(self) -> DataFrame:
        return self._get(
            "sale_lines", lambda: legacy.sale_lines(self.catalog_lines, self.headers, self.settings)
        )

    @property
    def refund_lines(self) -> DataFrame:
        return self._get(
            "refund_lines", lambda: legacy.refund_lines(self.catalog_lines, self.headers, self.settings)
        )

    @property
    def kit_allocation(self) -> DataFrame:
        return self._get(
            "kit_allocation", lambda: legacy.allocate_kits(self.sale_lines, self.settings)
        )

    @property
    def kit_refund_allocation(self) -> DataFrame:
        def build() -> DataFrame:
            alloc = legacy.allocate_kits(self.refund_lines, self.settings)
            orig = self.refund_lines.select(
                F.col("id").alias("order_line_id"), "original_order"
            )
            return alloc.join(orig, "order_line_id", "inner")

        return self._get("kit_refund_allocation", build)

    @property
    def priced_sale_lines(self) -> DataFrame:
        return self._get(
            "priced_sale_lines",
            lambda: legacy.priced_sale_lines(self.sale_lines, self.kit_allocation, self.settings),
        )

    @property
    def priced_refund_lines(self) -> DataFrame:
        return self._get(
            "priced_refund_lines",
            lambda: legacy.priced_refund_lines(
                self.refund_lines, self.kit_refund_allocation, self.settings
            ),
        )


    # storefront
    @property
    def store_totals(self) -> DataFrame:
        return self._get(
            "store_totals",
            lambda: sf.order_totals(
                self.src.store_orders,
                self.src.store_order_lines,
                self.src.store_transactions,
                self.settings,
            ),
        )

    @property
    def references(self) -> DataFrame:
        return self._get("references", lambda: sf.legacy_references(self.src.store_orders))

    @property
    def customers(self) -> DataFrame:
        return self._get("customers", lambda: sf.customers(self.src.store_customers))

    @property
    def bundle_variants(self) -> DataFrame:
        return self._get(
            "bundle_variants",
            lambda: marts.bundle_variants(self.src.store_products, self.items, self.settings),
        )

    @property
    def product_variants(self) -> DataFrame:
        return self._get(
            "product_variants",
            lambda: marts.product_variants(
                self.src.store_products, self.items, self.bundle_variants, self.settings
            ),
        )

    @property
    def store_priced_lines(self) -> DataFrame:
        def build() -> DataFrame:
            priced = sf.priced_lines(
                self.src.store_order_lines, self.src.store_orders, self.src.store_products, self.settings
            )
            # Catalog ids of the variant sold; both models are one catalog in size.
            b = self.bundle_variants.groupBy(
                "sku", F.col("storefront_bundle_variant_id").alias("variant_id")
            ).agg(F.max("catalog_id").alias("b_catalog_id"))
            p = self.product_variants.groupBy(
                "sku", F.col("storefront_variant_id").alias("variant_id")
            ).agg(F.max("catalog_id").alias("p_catalog_id"))
            j = priced.join(catalog.dimension(b), ["sku", "variant_id"], "left").join(
                catalog.dimension(p), ["sku", "variant_id"], "left"
            )
            return j.withColumn("catalog_id", F.coalesce("p_catalog_id", "b_catalog_id")).withColumn(
                "catalog_type",
                F.when(F.col("p_catalog_id").isNotNull(), F.lit("Product")).when(
                    F.col("b_catalog_id").isNotNull(), F.lit("Bundle")
                ),
            ).drop("p_catalog_id", "b_catalog_id")

        return self._get("store_priced_lines", build)

    @property
    def store_line_refunds(self) -> DataFrame:
        return self._get(
            "store_line_refunds",
            lambda: sf.line_refunds(self.src.store_orders, self.src.store_order_lines),
        )

    @property
    def store_refunds(self) -> DataFrame:
        return self._get(
            "store_refunds",
            lambda: sf.refund_events(self.src.store_transactions, self.src.store_orders, self.settings),
        )

    # marts
    @property
    def orders(self) -> DataFrame:
        return self._get(
            "orders", lambda: marts.orders(self.store_totals, self.netted, self.references)
        )

    @property
    def retired_orders(self) -> DataFrame:
        return self._get(
            "retired_orders",
            lambda: marts.orders(self.store_totals, self.netted, self.references, retired=True),
        )

    @property
    def processed(self) -> DataFrame:
        return self._get("processed", lambda: marts.processed(self.orders))

    def order_lines(self, retired: bool = False) -> DataFrame:
        def build() -> DataFrame:
            s = marts.storefront_line_facts(self.store_priced_lines)
            lg = marts.legacy_line_facts(self.priced_sale_lines, self.kit_allocation)
            o = self.retired_orders if retired else self.orders
            return marts.order_lines(s, lg, o, retired=retired)

        return self._get(f"order_lines_{retired}", build)

    def read_order_lines(self, published: DataFrame) -> None:
        """Take the order lines from their published mart from now on."""
        self._memo["order_lines_False"] = published.withColumnRenamed("catalog_type", "bundle_line_kind")

    def order_discounts(self, retired: bool = False) -> DataFrame:
        o = self.retired_orders if retired else self.orders
        return self._get(
            f"order_discounts_{retired}",
            lambda: marts.order_discounts(self.src.store_orders, self.catalog_lines, o, self.settings),
        )

    @property
    def legacy_host_credits(self) -> DataFrame:
        return self._get(
            "legacy_host_credits",
            lambda: marts.legacy_host_credits(self.catalog_lines, self.processed, self.settings),
        )

    @property
    def gift_cards(self) -> DataFrame:
        return self._get(
            "gift_cards",
            lambda: marts.gift_card_payments(
                sf.gift_card_sales(self.src.store_transactions, self.settings), self.processed
            ),
        )

    def distributors(self, retired: bool = False) -> DataFrame:
        return self._get(
            f"distributors_{retired}",
            lambda: marts.distributors(
                self.customers, legacy.distributor_accounts(self.src.distributors), retired=retired
            ),
        )

    def bundle_purchases(self, retired: bool = False) -> DataFrame:
        o = self.retired_orders if retired else self.orders
        return self._get(
            f"bundle_purchases_{retired}",
            lambda: marts.bundle_purchases(self.order_lines(retired), self.kit_allocation, o),
        )


def model_for(spark: SparkSession, root: str) -> Model:
    """A new model of ``root``, so that every job lists the files that are there when it starts."""
    return Model(spark, root)


def written(job):
    """Make a job publish its table: write it by full overwrite and return it read back.

    A caller that passes its own ``model`` gets the plan and writes it itself.
    """

    @functools.wraps(job)
    def run(spark: SparkSession, root: str, model: Model | None = None) -> DataFrame:
        table = job(spark, root, model)
        if model is not None:
            return table
        return spark.read.parquet(write_mart(table, _warehouse(spark), refresh.SUBJECT, job.__name__))

    return run


# ---------------------------------------------------------------------------- legacy jobs


def legacy_order_headers(spark: SparkSession, root: str) -> DataFrame:
    """Live legacy headers and refunds: money in cents, business month, entry and posting times."""
    return model_for(spark, root).headers.select(
        "order_number",
        "original_order",
        "order_source",
        "order_status",
        "distributor_id",
        "distributor_status",
        "bonus_period",
        "entered_at",
        "posted_at",
        "retail_amount_cents",
        "pv_qualifying_amount_cents",
        "discount_amount_cents",
        "sales_tax_cents",
        "freight_amount_cents",
        "total_invoice_cents",
    )


def legacy_order_refund_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each legacy sale with each of its refunds; unrefunded sales once with zero amounts."""
    m = model_for(spark, root)
    return legacy.order_refund_pairs(m.headers, m.settings).select(
        "order_number",
        "refund_order_number",
        "refund_status",
        "refund_retail_cents",
        "refund_discount_cents",
        "refund_tax_cents",
        "refund_freight_cents",
        "refund_invoice_cents",
    )


def legacy_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Legacy refund events under the original order id, with time and business month."""
    m = model_for(spark, root)
    return legacy.refund_events(m.headers, m.settings)


def legacy_orders_netted(spark: SparkSession, root: str) -> DataFrame:
    """One row per legacy sale with refunds netted, statuses, tags and reward flag."""
    return model_for(spark, root).netted.select(
        "order_number",
        "order_source",
        "financial_status",
        "fulfillment_status",
        "refund_invoice_cents",
        "total_order_amount_cents",
        "order_tags",
        "redeemed_pop_up_reward",
    )


def monthly_net_revenue_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Net legacy revenue per business month and financial status."""
    return legacy.net_revenue_by_month(model_for(spark, root).netted)


def catalog_items(spark: SparkSession, root: str) -> DataFrame:
    """The legacy catalog: products and bundles behind every SKU, in one shape."""
    return model_for(spark, root).items.select(
        "sku", "skuable_type", "item_id", "name", "price", "pv", "category", "sub_category"
    )


def catalog_sku_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """SKU codes listed more than once and how many distinct (and missing) items they name."""
    src = model_for(spark, root).src
    return catalog.sku_conflicts(src.catalog_skus, src.catalog_products, src.catalog_bundles)


def legacy_raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """Live legacy lines in cents with catalog names and buyer status from recent headers."""
    return model_for(spark, root).raw_lines.select(
        "id",
        "order_number",
        "order_line",
        "kit_line",
        "sku",
        "product_name",
        "quantity_ordered",
        "retail_amount_cents",
        "sales_price_cents",
        "distributor_status",
        "currency_code",
    )


_ALLOCATION_COLUMNS = [
    "order_number",
    "order_line_id",
    "order_line",
    "sku",
    "header_sku",
    "promo_id",
    "is_header",
    "share",
    "allocated_revenue_cents",
]


def legacy_bundle_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Each legacy kit header's price allocated to its components pro rata to catalog value."""
    return model_for(spark, root).kit_allocation.select(*_ALLOCATION_COLUMNS)


def legacy_bundle_refund_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Kit allocation over refund headers, keyed to the original order."""
    cols = list(_ALLOCATION_COLUMNS)
    cols.insert(1, "original_order")
    cols.insert(8, "quantity_returned")
    return model_for(spark, root).kit_refund_allocation.select(*cols)


def legacy_order_lines_priced(spark: SparkSession, root: str) -> DataFrame:
    """Legacy sale lines priced in storefront vocabulary, kit components at their allocation."""
    return model_for(spark, root).priced_sale_lines.select(
        "order_line_id",
        "order_id",
        "sku",
        "quantity_ordered",
        "price_cents",
        "subtotal_cents",
        "pre_tax_cents",
        "bundle_discount_cents",
        "order_discount_cents",
    )


def legacy_line_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Legacy refund lines priced under the original order."""
    return model_for(spark, root).priced_refund_lines


# ---------------------------------------------------------------------------- storefront jobs


def storefront_orders(spark: SparkSession, root: str) -> DataFrame:
    """Storefront order money totals rebuilt from transactions and child records, in cents."""
    return model_for(spark, root).store_totals.select(
        "order_id",
        "order_invoice_amount_cents",
        "order_refund_amount_cents",
        "total_order_amount_cents",
        "subtotal_amount_cents",
        "sales_tax_amount_cents",
        "total_discount_amount_cents",
        "shipping_amount_cents",
        "shipping_tax_amount_cents",
        "subtotal_refund_cents",
        "sales_tax_refund_cents",
        "shipping_refund_cents",
        "shipping_tax_refund_cents",
        "order_adjustment_amount_cents",
        "order_adjustment_tax_amount_cents",
    )


def storefront_order_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Per storefront order: mapped tags, reward flag, buyer status, volume and attribution."""
    m = model_for(spark, root)
    return sf.order_attributes(m.src.store_orders, m.settings).select(
        "order_id",
        "order_tag_type",
        "redeemed_pop_up_reward",
        "distributor_status",
        "pv_qualifying_amount_cents",
        "sponsor_id",
        "party_id",
        "host_id",
        "portal_reference",
        "legacy_reference",
    )


def storefront_customers(spark: SparkSession, root: str) -> DataFrame:
    """Live storefront customers with legacy ids, site handles, default address and consent."""
    return model_for(spark, root).customers.select(
        "customer_id",
        "email",
        "brand_ambassador_id",
        "sponsor_id",
        "distributor_status",
        "site",
        "partner_site",
        "city",
        "state",
        "email_marketing_consent_state",
    )


def storefront_products(spark: SparkSession, root: str) -> DataFrame:
    """Live storefront products with their legacy catalog id and sub-category."""
    return sf.products(model_for(spark, root).src.store_products).select(
        "product_id",
        "product_title",
        "product_type",
        "status",
        "created_at",
        "catalog_product_id",
        "sub_category_name",
    )


def storefront_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Storefront lines with the price waterfall, subscription-box members priced from their box."""
    return model_for(spark, root).store_priced_lines.select(
        "order_line_id",
        "order_id",
        "sku",
        "quantity",
        "price_cents",
        "bundle_discount_cents",
        "subtotal_cents",
        "pre_tax_cents",
        "order_discount_cents",
    )


def storefront_line_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Storefront refunded line items in cents, linked to the refunded line's order."""
    return model_for(spark, root).store_line_refunds


def storefront_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Successful storefront refund transactions with note, restock and local business month."""
    return model_for(spark, root).store_refunds


def gift_card_payments(spark: SparkSession, root: str) -> DataFrame:
    """Gift-card sale transactions on processed storefront orders, in cents."""
    return model_for(spark, root).gift_cards


def storefront_pop_credits(spark: SparkSession, root: str) -> DataFrame:
    """Pop-up discount codes redeemed on processed storefront orders."""
    m = model_for(spark, root)
    return marts.storefront_pop_credits(m.order_discounts(), m.processed, m.settings)


def legacy_host_credits(spark: SparkSession, root: str) -> DataFrame:
    """Legacy host-credit lines on processed legacy orders, as positive amounts."""
    return model_for(spark, root).legacy_host_credits


# ---------------------------------------------------------------------------- marts


@written
def orders_mart(spark: SparkSession, root: str, model: Model | None = None) -> DataFrame:
    """Orders of both systems; mirrored legacy orders and storefront test orders removed."""
    return (model or model_for(spark, root)).orders.select(
        "order_id",
        "order_source",
        "financial_status",
        "order_invoice_amount_cents",
        "order_refund_amount_cents",
        "total_order_amount_cents",
    )


@written
def processed_orders_mart(spark: SparkSession, root: str, model: Model | None = None) -> DataFrame:
    """Orders that are neither cancelled nor unfulfilled."""
    return (model or model_for(spark, root)).processed.select(
        "order_id", "order_source", "fulfillment_status", "total_order_amount_cents"
    )


def order_lines_mart(spark: SparkSession, root: str, model: Model | None = None) -> DataFrame:
    """Order lines of both systems with the price waterfall, for orders of the orders mart."""
    return (model or model_for(spark, root)).order_lines().withColumnRenamed("bundle_line_kind", "catalog_type")


@written
def order_line_refunds_mart(spark: SparkSession, root: str, model: Model | None = None) -> DataFrame:
    """Refunded line items of both systems, keyed to the original order."""
    m = (model or model_for(spark, root))
    return marts.order_line_refunds(m.store_line_refunds, m.priced_refund_lines)


@written
def refunds_mart(spark: SparkSession, root: str, model: Model | None = None) -> DataFrame:
    """Refund events of both systems under the original order id."""
    m = (model or model_for(spark, root))
    return marts.refunds(m.store_refunds, legacy.refund_events(m.headers, m.settings))


@written
def order_discounts_mart(spark: SparkSession, root: str, model: Model | None = None) -> DataFrame:
    """Distinct discount codes and legacy discount lines per surviving order."""
    return (model or model_for(spark, root)).order_discounts()


@written
def bundle_variants_mart(spark: SparkSession, root: str, model: Model | None = None) -> DataFrame:
    """Bundle variants matched between the storefront and the legacy catalog by SKU."""
    return (model or model_for(spark, root)).bundle_variants.drop("bundle_category_type")


@written
def product_variants_mart(spark: SparkSession, root: str, model: Model | None = None) -> DataFrame:
    """Legacy catalog products with their non-bundle storefront variants."""
    return (model or model_for(spark, root)).product_variants


@written
def distributors_mart(spark: SparkSession, root: str, model: Model | None = None) -> DataFrame:
    """Storefront customers linked to legacy accounts; storefront sponsor and status win."""
    return (model or model_for(spark, root)).distributors()


@written
def promotions_mart(spark: SparkSession, root: str, model: Model | None = None) -> DataFrame:
    """One row per discount code with its price rule terms."""
    m = (model or model_for(spark, root))
    return marts.promotions(m.src.price_rules, m.settings)


@written
def host_credits_mart(spark: SparkSession, root: str, model: Model | None = None) -> DataFrame:
    """Host-credit redemptions of both systems, distinct."""
    m = (model or model_for(spark, root))
    return marts.host_credits(m.order_discounts(), m.legacy_host_credits, m.settings)


def bundle_purchases_mart(spark: SparkSession, root: str, model: Model | None = None) -> DataFrame:
    """Bundle purchases rebuilt from order lines in four branches."""
    return (model or model_for(spark, root)).bundle_purchases()


# ---------------------------------------------------------------------------- retired marts


@written
def retired_orders_mart(spark: SparkSession, root: str, model: Model | None = None) -> DataFrame:
    """The orders mart keeping storefront test orders, with the test flag."""
    return (model or model_for(spark, root)).retired_orders.select(
        "order_id", "order_source", "financial_status", "total_order_amount_cents", "test"
    )


@written
def retired_paid_orders(spark: SparkSession, root: str, model: Model | None = None) -> DataFrame:
    """Orders of the retired orders mart whose financial status is paid."""
    return marts.paid((model or model_for(spark, root)).retired_orders).select(
        "order_id", "order_source", "total_order_amount_cents"
    )


def retired_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines restricted to the retired orders mart, without buyer status."""
    return model_for(spark, root).order_lines(retired=True).withColumnRenamed("bundle_line_kind", "catalog_type")


@written
def retired_order_discounts(spark: SparkSession, root: str, model: Model | None = None) -> DataFrame:
    """Discounts per order of the retired orders mart, test orders included."""
    return (model or model_for(spark, root)).order_discounts(retired=True)


@written
def retired_distributors(spark: SparkSession, root: str, model: Model | None = None) -> DataFrame:
    """The distributors mart without phone."""
    return (model or model_for(spark, root)).distributors(retired=True)


def retired_bundle_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Bundle purchases over the retired order lines and orders."""
    return model_for(spark, root).bundle_purchases(retired=True)


def retired_bundle_variants(spark: SparkSession, root: str) -> DataFrame:
    """The retired bundle variants table: as the current one, without a category type."""
    return model_for(spark, root).bundle_variants.drop("bundle_category_type")


def retired_product_variants(spark: SparkSession, root: str) -> DataFrame:
    """The retired product variants table (same rows as the current one)."""
    return model_for(spark, root).product_variants


def retired_order_line_refunds(spark: SparkSession, root: str) -> DataFrame:
    """The retired line refunds table (same rows as the current one)."""
    return order_line_refunds_mart(spark, root, model_for(spark, root))


def retired_refunds(spark: SparkSession, root: str) -> DataFrame:
    """The retired refunds table (same rows as the current one)."""
    return refunds_mart(spark, root, model_for(spark, root))


def retired_promotions(spark: SparkSession, root: str) -> DataFrame:
    """The retired promotions table (same rows as the current one)."""
    return promotions_mart(spark, root, model_for(spark, root))


def stored_value_credits(spark: SparkSession, root: str) -> DataFrame:
    """Gift-card payments and legacy host credits, duplicates kept, origin exposed."""
    m = model_for(spark, root)
    return marts.stored_value_credits(m.gift_cards, m.legacy_host_credits)


def bundle_allocation_balance(spark: SparkSession, root: str) -> DataFrame:
    """Whether legacy kit allocations add back up to the kit price, per order, kit SKU and promo."""
    return legacy.allocation_balance(model_for(spark, root).kit_allocation)


def bundle_component_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Which products legacy kits are built from, with their allocated revenue."""
    return legacy.component_popularity(model_for(spark, root).kit_allocation)


# ---------------------------------------------------------------------------- reports


def monthly_revenue_by_system(spark: SparkSession, root: str) -> DataFrame:
    """Invoice, refunds and net revenue per month for each order system."""
    return analytics.revenue_by_system(model_for(spark, root).orders)


def distributor_monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying volume per legacy account and month, from both systems."""
    m = model_for(spark, root)
    return analytics.distributor_volume(m.netted, m.orders, m.distributors(), m.settings)


def _product_sales(m: Model) -> DataFrame:
    return m._get(
        "product_sales",
        lambda: analytics.product_sales(
            analytics.published_lines(m.store_priced_lines, m.priced_sale_lines, m.orders)
        ),
    )


def product_sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Units and line revenue per SKU and month across both systems."""
    return _product_sales(model_for(spark, root))


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The twenty SKUs with the highest line revenue over the whole history."""
    return analytics.top_products(_product_sales(model_for(spark, root)), 20)


def category_sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Line revenue per catalog category and sub-category per month."""
    m = model_for(spark, root)
    return analytics.category_sales(_product_sales(m), m.items)


def refund_rate_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Share of sold storefront units that were refunded, per SKU."""
    src = model_for(spark, root).src
    return analytics.refund_rate(src.store_orders, src.store_order_lines)


def refund_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Units sold and refunded per SKU and sale month in both systems."""
    m = model_for(spark, root)
    return analytics.refund_rate_by_month(
        m.src.store_orders, m.src.store_order_lines, m.priced_sale_lines, m.priced_refund_lines, m.orders
    )


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Orders, first and last order time and net spend per storefront customer."""
    return analytics.lifetime_value(model_for(spark, root).orders)


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Active customers per first-order cohort month and months since."""
    return analytics.cohort_retention(model_for(spark, root).orders)


def subscription_retention(spark: SparkSession, root: str) -> DataFrame:
    """First-time subscribers and how many renew, per month of their first subscription order."""
    return analytics.subscription_retention(model_for(spark, root).orders)


def discount_code_usage(spark: SparkSession, root: str) -> DataFrame:
    """Observed uses of each discount code against the usage recorded on its price rule."""
    m = model_for(spark, root)
    return analytics.discount_code_usage(m.src.store_orders, m.orders, m.src.price_rules)


def host_credit_totals_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Host-credit redemptions per month and system with their total value."""
    m = model_for(spark, root)
    credits = marts.host_credits(m.order_discounts(), m.legacy_host_credits, m.settings)
    return analytics.host_credit_totals(credits, m.orders)


def pop_up_reward_redemptions(spark: SparkSession, root: str) -> DataFrame:
    """Pop-up reward orders per month in both systems, with their net value."""
    return analytics.pop_up_redemptions(model_for(spark, root).orders)


def sales_tax_by_state_month(spark: SparkSession, root: str) -> DataFrame:
    """Sales and shipping tax per ship-to state and month, both systems."""
    return analytics.sales_tax_by_state(model_for(spark, root).orders)


def buyer_status_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Orders and net revenue per buyer status at purchase and month."""
    return analytics.buyer_status_mix(model_for(spark, root).orders)


def shipping_net_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Storefront shipping charged, refunded and net per month."""
    m = model_for(spark, root)
    return analytics.shipping_net(m.orders, m.store_totals)


def sku_copurchase_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of SKUs bought together in at least 0.1% of multi-SKU storefront baskets."""
    src = model_for(spark, root).src
    return analytics.copurchase_pairs(src.store_orders, src.store_order_lines)


def mirrored_order_audit(spark: SparkSession, root: str) -> DataFrame:
    """Storefront orders naming a legacy order, and whether that legacy sale exists."""
    src = model_for(spark, root).src
    return audits.mirrored_order_audit(src.store_orders, src.ordermaster)


def order_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Storefront orders whose captured payments differ from the total rebuilt from children."""
    return audits.order_total_reconciliation(model_for(spark, root).store_totals)


def orders_without_lines(spark: SparkSession, root: str) -> DataFrame:
    """Surviving orders without any order line."""
    m = model_for(spark, root)
    return audits.orders_without_lines(m.orders, m.src.store_order_lines, m.src.orderlines)


def unmatched_sku_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines whose SKU no catalog knows, per system and SKU."""
    src = model_for(spark, root).src
    return audits.unmatched_sku_lines(
        src.orderlines, src.store_order_lines, src.catalog_skus, src.store_products
    )


def duplicate_transaction_report(spark: SparkSession, root: str) -> DataFrame:
    """Payment transactions delivered more than once."""
    return audits.duplicate_transactions(model_for(spark, root).src.store_transactions)


def cross_system_customer_match(spark: SparkSession, root: str) -> DataFrame:
    """Legacy accounts matched to storefront customers by normalized email."""
    src = model_for(spark, root).src
    return audits.cross_system_customer_match(src.distributors, src.store_customers)


def customer_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Customers and legacy accounts that are the same person, over shared emails and stored ids."""
    m = model_for(spark, root)
    links = m.distributors().select(
        F.col("storefront_customer_id").alias("customer_id"), F.col("brand_ambassador_id").alias("distributor_id")
    )
    return identity.identity_groups(spark, m.customers, m.src.distributors, links)


@written
def order_change_history(spark: SparkSession, root: str, model: Model | None = None) -> DataFrame:
    """Every version of each order in both systems with the time span in which it held."""
    src = (model or model_for(spark, root)).src
    return history.order_versions(
        src.store_orders, src.store_order_changes, src.ordermaster, src.ordermaster_changes
    )


def open_orders_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Orders waiting to be shipped at the end of each day in both systems, and since when."""
    src = model_for(spark, root).src
    states = history.order_states(
        src.store_orders, src.store_order_changes, src.ordermaster, src.ordermaster_changes
    )
    return order_times.open_orders_by_day(states)


def time_to_refund_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of storefront orders refunded within so many days of purchase, per buyer status."""
    m = model_for(spark, root)
    orders = sf.order_attributes(m.src.store_orders, m.settings).where(not_true("test"))
    return order_times.refund_curve(
        orders.select("order_id", "created_at", "distributor_status"), m.src.store_transactions
    )


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """The ten products that each storefront customer is most likely to buy next."""
    src = model_for(spark, root).src
    placed = live_rows(src.store_orders).where(not_true("test"))
    return recommendations.recommendations(recommendations.purchases(placed, src.store_order_lines))


def bonus_period_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Refunds landing in a later business month than their sale."""
    m = model_for(spark, root)
    r = marts.refunds(m.store_refunds, legacy.refund_events(m.headers, m.settings))
    return audits.bonus_period_restatement(r, m.headers, m.src.store_orders, m.settings)


def over_refunded_orders(spark: SparkSession, root: str) -> DataFrame:
    """Surviving orders whose refunds exceed their invoice."""
    return audits.over_refunded(model_for(spark, root).orders)


def party_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sales per home party named in storefront note attributes."""
    m = model_for(spark, root)
    return audits.party_sales(m.orders, m.settings)


def sponsor_attribution_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Sponsor named at checkout against the buyer's recorded sponsor."""
    m = model_for(spark, root)
    return audits.sponsor_attribution_mismatch(m.orders, m.distributors(), m.settings)


def marketing_audience_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Consenting live storefront customers per state, and how many have an email."""
    return audits.marketing_audience(model_for(spark, root).customers)


def sponsor_tree_depth(spark: SparkSession, root: str) -> DataFrame:
    """Depth and root of each legacy account in the sponsor tree, flagging sponsor cycles."""
    return sponsors.tree_depth(spark, model_for(spark, root).src.distributors)


def sponsor_downline_volume(spark: SparkSession, root: str) -> DataFrame:
    """Group volume of each legacy account over its whole sponsor downline."""
    m = model_for(spark, root)
    volume = analytics.distributor_volume(m.netted, m.orders, m.distributors(), m.settings)
    return sponsors.downline_volume(spark, m.src.distributors, volume)


def approx_distinct_buyers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct storefront buyers per month, cheap enough for dashboards."""
    return analytics.approx_buyers_by_month(model_for(spark, root).src.store_orders)


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of net order value per order system."""
    return analytics.approx_value_quantiles(model_for(spark, root).orders)


def heavy_hitter_skus(spark: SparkSession, root: str) -> DataFrame:
    """SKUs on at least 1% of storefront order lines, found in one pass with bounded memory."""
    lines = model_for(spark, root).src.store_order_lines.select("sku")
    return analytics.frequent_values(lines, "sku", 0.01)


# ---------------------------------------------------------------------------- learned reports


def refund_likelihood_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each published storefront order is refunded, learned from past refunds."""
    m = model_for(spark, root)
    feats = models.refund_features(m.orders, m.store_totals, m.src.store_order_lines)
    return models.refund_likelihood(feats)


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Storefront customers scored by recency, frequency and spend, with a segment name."""
    m = model_for(spark, root)
    return models.customer_segments(m.orders, m.customers)


def monthly_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue forecast for the next three months per order system."""
    return models.sales_forecast(model_for(spark, root).orders, 3)


# ---------------------------------------------------------------------------- whole refresh


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ledgerloom"


def _root_key(root: str) -> str:
    """Short name of a folder of raw tables, for what is written about it."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def full_refresh_all_marts(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every current mart in dependency order and report each mart's row count.

    Marts are written under ``<spark.sql.warehouse.dir>/ledgerloom/marts`` by full overwrite.
    """
    return refresh.refresh_marts(spark, root, _warehouse(spark), builders=_mart_builders(), model_factory=Model)


def _mart_builders() -> dict:
    builders = {name: globals()[name] for name in refresh.CURRENT_MARTS}
    return {k: (lambda f: lambda s, r, m: f(s, r, model=m))(f) for k, f in builders.items()}


def incremental_refresh_all_marts(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Build every current mart, apply the order change feeds to the stored marts and report what changed.

    Only orders that the feeds concern are built again. The marts lie under
    ``<spark.sql.warehouse.dir>/ledgerloom/incremental/<key of root>``: as built from the order tables in
    ``before``, with the changes in ``after``. The same ``run_id`` resumes a run that stopped.
    """
    run = run_id or uuid.uuid4().hex
    base = f"{_warehouse(spark)}/incremental/{_root_key(root)}"
    built = {"builders": _mart_builders(), "run_id": run}
    refresh.refresh_marts(spark, root, f"{base}/before", model_factory=Model, **built)
    src = Sources(spark, root)
    raw = {name: src.table(name) for name in (*SCHEMAS, *CHANGE_FEEDS)}
    touched = spark.read.parquet(write_mart(incremental.touched_orders(raw), base, "changes", "touched_orders"))
    inputs = {}
    for name, rows in incremental.order_inputs(raw, touched).items():
        inputs[name] = spark.read.parquet(write_mart(rows, base, "changes", name))

    def model(spark: SparkSession, root: str) -> Model:
        changed = Model(spark, root)
        changed.src.replace(inputs)
        return changed

    refresh.refresh_marts(spark, root, f"{base}/changes", model_factory=model, names=incremental.ORDER_MARTS, **built)
    return incremental.replace_orders(spark, f"{base}/before", f"{base}/changes", touched, f"{base}/after")


def erase_deleted_customers(spark: SparkSession, root: str) -> DataFrame:
    """Write copies of all tables with personal data without that of deleted customers; list their records.

    The copies lie under ``<spark.sql.warehouse.dir>/ledgerloom/erased/<key of root>``, named like the raw
    tables, so that folder can take their place; the raw tables are not touched. Amounts and ids stay.
    Notes go too, also those that name the legacy order an order repeats: publish marts before erasing.
    """
    src = Sources(spark, root)
    marked = erasure.mark_erased({name: src.table(name) for name in erasure.PERSONAL})
    for name, (_, _, columns) in erasure.PERSONAL.items():
        copy = erasure.cleaned(marked[name], columns)
        write_mart(copy, _warehouse(spark), f"erased/{_root_key(root)}", f"{name}.parquet")
    return erasure.erased_records(marked)


def legacy_distributors(spark: SparkSession, root: str) -> DataFrame:
    """Legacy accounts as the order system holds them."""
    return model_for(spark, root).src.distributors


INTERMEDIATE_RESULTS = (
    legacy_order_headers, legacy_raw_lines, legacy_bundle_allocation, legacy_bundle_refund_allocation,
    legacy_order_refund_pairs, legacy_refunds, storefront_refunds, legacy_orders_netted,
    legacy_order_lines_priced, legacy_line_refunds, catalog_items, legacy_host_credits, legacy_distributors,
    storefront_customers, storefront_products, storefront_order_lines, storefront_line_refunds,
    storefront_orders, storefront_order_attributes, gift_card_payments, storefront_pop_credits,
)


def intermediate_result_views(spark: SparkSession, root: str) -> DataFrame:
    """Make every staging and intermediate result readable in SQL by name; their row counts.

    The views stay for the life of the session and are computed anew whenever they are read.
    """
    counts = []
    for job in INTERMEDIATE_RESULTS:
        publish_view(job(spark, root), job.__name__)
        rows = spark.table(job.__name__).agg(F.count(F.lit(1)).alias("row_count"))
        counts.append(rows.select(F.lit(job.__name__).alias("view_name"), "row_count"))
    return functools.reduce(DataFrame.unionByName, counts)


def mart_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Publish the marts and test them for repeated keys and references that lead nowhere."""
    published = (
        orders_mart, refunds_mart, order_line_refunds_mart, order_discounts_mart, promotions_mart,
        bundle_variants_mart, distributors_mart, bundle_purchases_mart,
    )
    tables = {job.__name__: job(spark, root) for job in published}
    # Bundle purchases come as a plan; written once, they are not put together again for each figure.
    name = bundle_purchases_mart.__name__
    tables[name] = spark.read.parquet(write_mart(tables[name], _warehouse(spark), refresh.SUBJECT, name))
    return mart_checks.check_marts(tables, model_for(spark, root).src.distributors, _warehouse(spark) + "/failed")


def raw_source_validation(spark: SparkSession, root: str) -> DataFrame:
    """Check raw tables against their schemas, count orphans, and write sound and orphaned rows apart."""
    report, clean = validation.validate_sources(spark, root, _warehouse(spark) + "/quarantine")
    for name, table in clean.items():
        write_mart(table, _warehouse(spark), "validated", name)
    return report


# ---------------------------------------------------------------------------- streams


def _stream_locations(spark: SparkSession, root: str, name: str) -> stream_queries.Locations:
    """Folders of one streaming job: tables under the warehouse, offsets under the checkpoints.

    Each target carries a generation marker beside its log and table; the checkpoint folder is
    named after it. Rerunning against the same target continues from its checkpoint, and a
    target that was removed starts again from the beginning with a new checkpoint.
    """
    tables = f"{_warehouse(spark)}/landed/{_root_key(root)}"
    generation = read_or_create_marker(spark, f"{tables}/{name}/_generation", uuid.uuid4().hex)
    checkpoints = f"{checkpoint_dir(spark)}/ledgerloom-streams/{generation}"
    return stream_queries.Locations(tables, checkpoints, name)


def transactions_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Land payment transactions from a stream exactly once per transaction id."""
    where = _stream_locations(spark, root, "transactions_landing")
    return stream_queries.land_transactions(spark, root, where)


def refund_stream_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-order refund totals maintained from the payment stream, late refunds counted."""
    where = _stream_locations(spark, root, "refund_totals")
    return stream_queries.refund_totals(spark, root, where)


def order_stream_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Storefront orders and buyers per UTC hour from the order stream, late rows counted."""
    where = _stream_locations(spark, root, "hourly_order_counts")
    return stream_queries.hourly_order_counts(spark, root, where)


def unpaid_order_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Storefront orders without a successful payment an hour after they were placed."""
    return alerts.unpaid_orders(spark, root, _stream_locations(spark, root, "unpaid_orders"))


def orders_incremental_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Storefront order totals kept current by merging order, line and payment streams."""
    where = _stream_locations(spark, root, "order_totals")
    return stream_queries.upsert_order_totals(spark, root, where)


def legacy_orders_incremental_merge(spark: SparkSession, root: str) -> DataFrame:
    """Netted legacy orders kept current as header versions and late refunds arrive."""
    where = _stream_locations(spark, root, "legacy_netted")
    return stream_queries.merge_legacy_orders(spark, root, where)
