"""Business constants of the retailer's two order systems, gathered in one frozen object.

Every plan takes a ``Settings`` so that a deployment can change a code or a cutoff without
touching the jobs. The defaults are the values the order systems actually use.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Settings:
    # Wall-clock zone of the business: refund months and promotion windows are read in it.
    business_zone: str = "America/Boise"
    # Legacy lines take currency and buyer status only from headers of this month onward.
    line_status_cutoff: dt.date = dt.date(2020, 1, 1)

    # Legacy order_source codes.
    refund_source: int = 904
    subscription_source: int = 903
    enrollment_source: int = 905
    pop_up_source: int = 915
    # Legacy order_status codes.
    unfulfilled_status: int = 1
    cancelled_status: int = 9

    # Legacy kit header flags (flag_2) and the pseudo-line item codes.
    kit_header_flags: tuple[str, ...] = ("M", "P")
    discount_code_item: str = "Discount"
    host_credit_item: str = "HOSTCREDIT"
    # Kit headers whose revenue is their component value, and the header code that carries none.
    value_priced_headers: tuple[str, ...] = ("2836", "2744", "1835")
    zero_priced_header: str = "0"
    # Kits whose names contain this text report a retail price of zero.
    free_kit_marker: str = "Perk Pack"
    # Promo code used when a legacy line has none.
    default_promo: str = "0"

    # Storefront order tags and their reporting names.
    order_tag_map: tuple[tuple[str, str], ...] = (
        ("Subscription First Order", "Subscription_First_Order"),
        ("Subscription Recurring Order", "Subscription_Recurring_Order"),
        ("Enrollment Order", "Enrollment_Order"),
    )
    pop_up_tag: str = "Pop-Up Code"
    # Storefront order metafield values and the buyer status they stand for.
    buyer_status_map: tuple[tuple[str, str], ...] = (
        ("Consumer Order", "C"),
        ("Affiliate Order", "A"),
        ("Distributor Order", "D"),
    )
    # Legacy order tags by order_source.
    legacy_tag_map: tuple[tuple[int, str], ...] = (
        (903, "Subscription_Order"),
        (905, "Enrollment_Order"),
    )
    # Substrings that mark a discount code as a host credit (case-sensitive).
    host_credit_patterns: tuple[str, ...] = ("POP", "TS")
    pop_up_credit_pattern: str = "POP"
    # Storefront product tags.
    bundle_tags: tuple[str, ...] = ("Bundle", "LoyaltyBox")
    bundle_type_tags: tuple[str, ...] = ("Bundle_Fixed", "Bundle_Custom", "LoyaltyBox")
    box_tag: str = "LoyaltyBox"
    keep_storefront_title_tag: str = "bogos-gift"
    gift_card_gateway: str = "gift_card"
    # Note attributes copied onto storefront orders, as (output column, attribute name).
    attribution_names: tuple[tuple[str, str], ...] = field(
        default=(
            ("sponsor_id", "SponsorID"),
            ("party_id", "PartyID"),
            ("host_id", "HostID"),
            ("date_of_birth", "dateOfBirth"),
            ("referrer", "referrer"),
            ("pws", "pws"),
            ("party_web_alias", "PartyWebAlias"),
        )
    )
    missing_attribute: str = "NONE"


DEFAULT = Settings()
