"""Reusable table operators: money and time normalisation, attribute extraction, roll-ups of
child rows, tag mapping, header carry-forward and pro-rata allocation.

Each operator is a DataFrame -> DataFrame function built from Spark built-ins; the plans in
``ledgerloom.plans`` compose them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ..functions.columns import (
    CENTS,
    after_first_colon,
    cents,
    date_at_hhmmsscc,
    local_month,
    round_ratio,
    wall_clock,
    yyyymm_to_date,
)

NAME_VALUE = ArrayType(
    StructType([StructField("name", StringType()), StructField("value", StringType())])
)


def normalize_money(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Dollar columns to cents (``decimal(38,2)``) under new names: ``{source: target}``."""
    return df.withColumns({dst: cents(src) for src, dst in columns.items()})


def _valid_time(hhmmsscc: Column) -> Column:
    t = F.lpad(hhmmsscc.cast("string"), 8, "0")
    hh, mi, ss = (F.substring(t, i, 2).cast("int") for i in (1, 3, 5))
    return (hh < 24) & (mi < 60) & (ss < 60) & (F.length(t) == 8)


def assemble_times(
    df: DataFrame, date_time_pairs: Mapping[str, tuple[str, str]], period: tuple[str, str] | None = None
) -> DataFrame:
    """Date + ``HHMMSScc`` columns to wall-clock timestamps, and a ``YYYYMM`` column to a date.

    ``date_time_pairs`` maps an output name to its (date column, time column). ``period`` is
    (source, output). Invalid or NULL parts give NULL instead of failing the job.
    """
    cols = {
        out: F.when(_valid_time(F.col(t)), date_at_hhmmsscc(F.col(d), F.col(t)))
        for out, (d, t) in date_time_pairs.items()
    }
    if period:
        src, out = period
        p = F.col(src)
        cols[out] = F.when((p % 100).between(1, 12), yyyymm_to_date(p))
    return df.withColumns(cols)


def localize_times(df: DataFrame, columns: Mapping[str, str], zone: str, month: str | None = None) -> DataFrame:
    """Instants to wall-clock times of ``zone``: ``{source: target}``; ``month`` names the
    first-of-month column derived from the first source, read in the same zone."""
    out = {dst: wall_clock(src, zone) for src, dst in columns.items()}
    if month:
        out[month] = local_month(next(iter(columns)), zone)
    return df.withColumns(out)


def pivot_attributes(
    eav: DataFrame, owner: str, keys: Sequence[str], key: str = "key", value: str = "value"
) -> DataFrame:
    """Key/value rows to one row per owner with one column per key; the greatest value wins."""
    return eav.groupBy(owner).agg(
        *[F.max(F.when(F.col(key) == k, F.col(value))).alias(k) for k in keys]
    )


def nested_attribute(arr: str | Column, key: str, *, ignore_case: bool = False, key_field: str = "key") -> Column:
    """Greatest non-NULL value among the ``{key, value}`` entries of an array named ``key``."""
    a = F.col(arr) if isinstance(arr, str) else arr
    wanted = key.lower() if ignore_case else key

    def match(e: Column) -> Column:
        k = F.lower(e[key_field]) if ignore_case else e[key_field]
        return (k == F.lit(wanted)) & e["value"].isNotNull()

    return F.array_max(F.transform(F.filter(a, match), lambda e: e["value"]))


def pivot_nested_attributes(df: DataFrame, column: str, keys: Mapping[str, str]) -> DataFrame:
    """Entries of a nested ``{key, value}`` array to columns: ``{output: key}``, greatest wins."""
    return df.withColumns({out: nested_attribute(column, k) for out, k in keys.items()})


def rollup_children(
    parent: DataFrame,
    child: DataFrame,
    key: str,
    measures: Mapping[str, Column],
    parent_key: str | None = None,
) -> DataFrame:
    """Per-parent sums of child measures, 0 when a parent has no children, without fan-out.

    ``measures`` maps an output name to a child expression (use ``F.when`` for conditional
    sums). Children are aggregated to one row per key first (partial aggregation before the
    shuffle), so the parent side is never multiplied.
    """
    sums = child.groupBy(F.col(key).alias("_rk")).agg(
        *[F.sum(expr).cast(CENTS).alias(name) for name, expr in measures.items()]
    )
    pk = parent_key or key
    j = parent.join(sums, parent[pk] == sums["_rk"], "left").drop("_rk")
    return j.withColumns({n: F.coalesce(F.col(n), F.lit(0).cast(CENTS)) for n in measures})


def map_tags(tags: str | Column, mapping: Sequence[tuple[str, str]]) -> Column:
    """Sorted distinct array of the mapped names of allowed tags (exact match); others dropped."""
    t = F.col(tags) if isinstance(tags, str) else tags
    m = F.create_map(*[F.lit(x) for pair in mapping for x in pair])
    clean = F.filter(F.coalesce(t, F.array().cast("array<string>")), lambda x: x.isNotNull())
    return F.array_sort(
        F.array_distinct(F.filter(F.transform(clean, lambda x: F.try_element_at(m, x)), lambda x: x.isNotNull()))
    )


def collect_tags(
    df: DataFrame, column: str, mapping: Sequence[tuple[str, str]], flags: Mapping[str, str], out: str = "tags"
) -> DataFrame:
    """Mapped tag array plus one boolean column per flag tag: ``{output: tag}``."""
    t = F.coalesce(F.col(column), F.array().cast("array<string>"))
    cols = {out: map_tags(column, mapping)}
    cols.update({name: F.array_contains(t, tag) for name, tag in flags.items()})
    return df.withColumns(cols)


def extract_attributes(
    df: DataFrame, column: str, names: Mapping[str, str], default: str = "NONE"
) -> DataFrame:
    """Named entries of a JSON list of ``{name, value}`` objects to columns: ``{output: name}``.

    The text is parsed, so key order inside each object does not matter; names match ignoring
    case; the greatest value wins when a name repeats; absent names give ``default``.
    """
    parsed = F.from_json(F.col(column), NAME_VALUE)

    def one(name: str) -> Column:
        vals = F.transform(
            F.filter(parsed, lambda a: (F.lower(a["name"]) == name.lower()) & a["value"].isNotNull()),
            lambda a: a["value"],
        )
        return F.coalesce(F.array_max(vals), F.lit(default))

    return df.withColumns({out: one(name) for out, name in names.items()})


def prefixed_tag(tags: str | Column, prefix: str) -> Column:
    """Greatest text after ``prefix:`` (any case, optional blanks, up to a double quote)."""
    t = F.col(tags) if isinstance(tags, str) else tags
    caps = F.transform(
        F.coalesce(t, F.array().cast("array<string>")),
        lambda x: F.nullif(F.regexp_extract(x, rf'(?i){prefix}:\s*([^"]*)', 1), F.lit("")),
    )
    return F.array_max(caps)


def extract_prefixed_tags(df: DataFrame, column: str, prefixes: Mapping[str, str]) -> DataFrame:
    """One column per prefix with the greatest ``prefix:value`` match: ``{output: prefix}``."""
    return df.withColumns({out: prefixed_tag(column, p) for out, p in prefixes.items()})


def extract_note_references(df: DataFrame, column: str, lines: Mapping[str, int]) -> DataFrame:
    """Text after the first ``:`` of given note lines: ``{output: line number (1-based)}``.

    A missing line or colon gives an empty string; a NULL note gives NULL.
    """
    n = F.col(column)

    def ref(line: int) -> Column:
        text = F.coalesce(F.get(F.split(n, "\n"), line - 1), F.lit(""))
        return F.when(n.isNotNull(), after_first_colon(text))

    return df.withColumns({out: ref(i) for out, i in lines.items()})


def assign_bundle_headers(
    lines: DataFrame,
    order: str,
    position: str,
    is_header: str | Column,
    carried: Mapping[str, str],
) -> DataFrame:
    """Carry the facts of the last header line before each line forward within its order.

    ``carried`` maps an output column to a header column; non-header lines get the values of
    the closest header above them (NULL when there is none). This is a window over each order
    ordered by position, the same as ``LAG ... IGNORE NULLS``.
    """
    h = F.col(is_header) if isinstance(is_header, str) else is_header
    w = Window.partitionBy(order).orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    return lines.withColumns(
        {out: F.last(F.when(h, F.col(src)), ignorenulls=True).over(w) for out, src in carried.items()}
    )


def allocate_pro_rata(
    df: DataFrame,
    group: Sequence[str],
    weight: str,
    totals: Mapping[str, str],
    share: str | None = None,
    *,
    small_groups: bool = False,
) -> DataFrame:
    """Share each row's ``total`` in proportion to its ``weight`` within its group.

    For every ``{output: total column}``: ``round(total * weight / Σ weight, 2)`` half up,
    computed exactly on whole numbers (weights and totals in cents); a NULL weight or a zero
    group sum gives 0. ``share`` adds the rounded share itself and ``denominator`` holds the
    group sum. There is no remainder fix-up, so a group's allocations can differ from its
    total by the rounding of each share. Group sums are an aggregation joined back, so a large
    group is pre-aggregated and its rows are never gathered into one task; rows without a group
    (a NULL key) are dropped. Where every group is small, as the lines of one order are, ``small_groups``
    sums over a window instead: ``df`` is then computed and shuffled once, and no row is dropped.
    """
    group_sum = F.sum(F.coalesce(F.col(weight), F.lit(0)))
    if small_groups:
        j = df.withColumn("_den", group_sum.over(Window.partitionBy(*group)))
    else:
        j = df.join(df.groupBy(*group).agg(group_sum.alias("_den")), list(group), "inner")
    ok = F.col(weight).isNotNull() & (F.col("_den") != 0)
    zero = F.lit(0).cast(CENTS)
    cols = {
        out: F.when(ok, round_ratio(F.col(total) * F.col(weight), F.col("_den"))).otherwise(zero)
        for out, total in totals.items()
    }
    if share:
        cols[share] = F.when(ok, round_ratio(F.col(weight), F.col("_den"))).otherwise(zero)
    cols["denominator"] = F.col("_den").cast(CENTS)
    return j.withColumns(cols).drop("_den")


def classify_orders(
    df: DataFrame,
    *,
    source: str,
    status: str,
    refunded: Column,
    total: str,
    tag_map: Sequence[tuple[int, str]],
    unfulfilled: int,
    cancelled: int,
    pop_up: int,
) -> DataFrame:
    """Order codes to storefront vocabulary: financial and fulfillment status, tags, reward flag.

    Refunded to exactly zero reads ``refunded``; refunded with something left reads
    ``partially_refunded``; everything else (over-refunds included) reads ``paid``.
    """
    tag = F.lit(None).cast("string")
    for code, name in tag_map:
        tag = F.when(F.col(source) == code, F.lit(name)).otherwise(tag)
    return df.withColumns(
        {
            "financial_status": F.when(refunded & (F.col(total) == 0), "refunded")
            .when(refunded & (F.col(total) > 0), "partially_refunded")
            .otherwise("paid"),
            "fulfillment_status": F.when(F.col(status) == unfulfilled, "unfulfilled").when(
                F.col(status) == cancelled, "cancelled"
            ),
            "order_tags": F.when(tag.isNotNull(), F.array(tag)).otherwise(F.array().cast("array<string>")),
            "redeemed_pop_up_reward": F.coalesce(F.col(source) == pop_up, F.lit(False)),
        }
    )
