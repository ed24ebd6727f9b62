"""Declared schemas of the raw source tables.

Reading with these schemas (instead of inferring) keeps every job's types stable across
files and lets ``read_source`` reject a file whose footer disagrees.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
CENTS = DecimalType(38, 2)

_TYPES: dict[str, DataType] = {
    "l": LongType(),
    "i": IntegerType(),
    "s": StringType(),
    "m": MONEY,
    "b": BooleanType(),
    "d": DateType(),
    "t": TimestampType(),
    "n": TimestampNTZType(),
    "f": DoubleType(),
}


def _struct(spec: str, **nested: DataType) -> StructType:
    """Build a struct from ``"name:code name:code"``; ``code`` ``x`` takes its type from ``nested``."""
    fields = []
    for item in spec.split():
        name, code = item.split(":")
        fields.append(StructField(name, nested[name] if code == "x" else _TYPES[code], True))
    return StructType(fields)


KEY_VALUE = ArrayType(_struct("key:s value:s"))

ORDERMASTER = _struct(
    "order_number:l original_order:l distributor_id:l order_source:i order_status:i order_type:s "
    "bonus_period:i entry_date:d entry_time:i post_date:d post_time:i discount_amount:m sales_tax:m "
    "total_invoice:m freight_amount:m price_1:m price_2:m price_3:m price_4:m discount_percent:f "
    "distributor_status:s country_code:s currency_code:s email_address:s ship_to_name:s "
    "ship_to_addr_1:s ship_to_city:s ship_to_state:s ship_to_zip:s ship_to_country:s "
    "last_update_time:n deleted:b"
)

ORDERLINES = _struct(
    "id:l order_number:l order_line:i kit_line:i item_code:s item_name_1:s flag_2:s promo_id:s "
    "quantity_ordered:i quantity_returned:i quantity_shipped:i sales_price:m price_1:m price_2:m "
    "price_3:m price_4:m taxable_price:m sales_category:s last_update_time:n deleted:b"
)

DISTRIBUTORS = _struct(
    "distributor_id:l sponsor_id:l distributor_name:s email_address:s distributor_status:s enroll_date:d"
)

CATALOG_SKUS = _struct("id:l name:s skuable_id:l skuable_type:s")

CATALOG_PRODUCTS = _struct(
    "id:l name:s price:m pv:m category:s sub_category:s style:s seasonality:s status:s component:b"
)

CATALOG_BUNDLES = _struct("id:l name:s status_id:l price:m pv:m value:m")

STORE_PRODUCTS = _struct(
    "id:l title:s product_type:s status:s created_at:t updated_at:t published_at:t tags:x "
    "variants:x metafields:x deleted:b",
    tags=ArrayType(StringType()),
    variants=ArrayType(_struct("id:l title:s sku:s price:m position:i")),
    metafields=KEY_VALUE,
)

PRICE_RULES = _struct(
    "id:l title:s created_at:t starts_at:t ends_at:t target_type:s target_selection:s "
    "allocation_method:s value_type:s value:m prerequisite_subtotal_range:f discount_codes:x",
    discount_codes=ArrayType(_struct("id:l code:s usage_count:l")),
)

STORE_CUSTOMERS = _struct(
    "id:l email:s first_name:s last_name:s phone:s verified_email:b email_marketing_consent_state:s "
    "email_marketing_consent_opt_in_level:s email_marketing_consent_updated_at:t created_at:t "
    "updated_at:t note:s tags:x addresses:x metafields:x deleted:b",
    tags=ArrayType(StringType()),
    addresses=ArrayType(
        _struct(
            "address_1:s address_2:s city:s province_code:s country_code:s zip:s latitude:f "
            "longitude:f is_default:b"
        )
    ),
    metafields=KEY_VALUE,
)

REFUND_LINE_ITEM = _struct("order_line_id:l quantity:i restock_type:s subtotal:m total_tax:m")

STORE_ORDERS = _struct(
    "id:l order_number:l customer_id:l checkout_id:l created_at:t processed_at:t updated_at:t "
    "cancelled_at:t cancel_reason:s financial_status:s fulfillment_status:s currency:s "
    "shipping_address_name:s shipping_address_address_1:s shipping_address_city:s "
    "shipping_address_province_code:s shipping_address_zip:s shipping_address_latitude:f "
    "shipping_address_longitude:f referring_site:s landing_site_base_url:s browser_ip:s "
    "buyer_accepts_marketing:b note:s note_attributes:s user_agent:s tags:x discount_codes:x "
    "shipping_lines:x adjustments:x discount_applications:x metafields:x refunds:x test:b "
    "deleted:b synced_at:t",
    tags=ArrayType(StringType()),
    discount_codes=ArrayType(_struct("code:s type:s amount:m")),
    shipping_lines=ArrayType(
        _struct(
            "id:l title:s price:m discounted_price:m tax_lines:x", tax_lines=ArrayType(MONEY)
        )
    ),
    adjustments=ArrayType(_struct("kind:s amount:m tax_amount:m")),
    discount_applications=ArrayType(
        _struct("index:i title:s target_selection:s target_type:s allocation_method:s")
    ),
    metafields=KEY_VALUE,
    refunds=ArrayType(
        _struct(
            "id:l created_at:t processed_at:t note:s restock:b refund_line_items:x",
            refund_line_items=ArrayType(REFUND_LINE_ITEM),
        )
    ),
)

STORE_ORDER_LINES = _struct(
    "id:l order_id:l product_id:l variant_id:l index:i sku:s title:s variant_title:s properties:s "
    "price:m quantity:i fulfillable_quantity:i total_discount:m pre_tax_price:m gift_card:b "
    "tax_lines:x discount_allocations:x",
    tax_lines=ArrayType(MONEY),
    discount_allocations=ArrayType(_struct("discount_application_index:i amount:m")),
)

STORE_TRANSACTIONS = _struct(
    "id:l order_id:l refund_id:l amount:m kind:s status:s gateway:s test:b currency:s "
    "created_at:t processed_at:t"
)

SCHEMAS: dict[str, StructType] = {
    "ordermaster": ORDERMASTER,
    "orderlines": ORDERLINES,
    "distributors": DISTRIBUTORS,
    "catalog_skus": CATALOG_SKUS,
    "catalog_products": CATALOG_PRODUCTS,
    "catalog_bundles": CATALOG_BUNDLES,
    "store_products": STORE_PRODUCTS,
    "price_rules": PRICE_RULES,
    "store_customers": STORE_CUSTOMERS,
    "store_orders": STORE_ORDERS,
    "store_order_lines": STORE_ORDER_LINES,
    "store_transactions": STORE_TRANSACTIONS,
}

# Later versions of rows of a table, delivered apart from it with the same columns.
CHANGE_FEEDS = {"store_order_changes": STORE_ORDERS, "ordermaster_changes": ORDERMASTER}

# Tables whose size is fixed by the business (catalogs, price rules), not by order volume.
# Joins with them are left to the planner, which broadcasts them by their measured size.
FIXED_SIZE_TABLES = frozenset(
    {"catalog_skus", "catalog_products", "catalog_bundles", "store_products", "price_rules"}
)


_SIMPLE = {
    "long": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(),
    "double": DoubleType(),
}


def simple_schema(spec: str) -> StructType:
    """``"name type, ..."`` with plain and ``decimal(p,s)`` types to a nullable ``StructType``.

    Built in Python, so it can run at import time before any session exists.
    """
    fields = []
    for name, typ, p, sc in re.findall(r"(\w+)\s+(decimal\((\d+),\s*(\d+)\)|\w+)", spec):
        dt = DecimalType(int(p), int(sc)) if p else _SIMPLE[typ]
        fields.append(StructField(name, dt, True))
    return StructType(fields)
