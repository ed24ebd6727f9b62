"""Column expressions shared by the jobs. All are built-in Spark functions, so they stay inside
whole-stage code generation; none needs a Python worker."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

CENTS = DecimalType(38, 2)
WHOLE = DecimalType(38, 0)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- money


def cents(c: str | Column) -> Column:
    """Dollars to cents as ``decimal(38,2)``; NULL stays NULL."""
    return (col_(c) * 100).cast(CENTS)


def zero(c: str | Column) -> Column:
    """NULL to 0 for a cents column."""
    return F.coalesce(col_(c).cast(CENTS), F.lit(0).cast(CENTS))


def sum_cents(c: str | Column) -> Column:
    """Sum of a cents column, 0 when nothing contributes."""
    return zero(F.sum(col_(c)))


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of a non-negative whole decimal by a positive one."""
    return ((a - F.pmod(a, b)) / b).cast(WHOLE)


def round_ratio(num: Column, den: Column, places: int = 2) -> Column:
    """``round(num / den, places)`` with half-way values rounded away from zero, exactly.

    ``num`` and ``den`` must hold whole numbers (cents, for example). Dividing decimals
    directly keeps only a few fractional digits once precision runs out, which can move a
    result at a rounding tie; whole-number arithmetic cannot. NULL when ``den`` is 0 or NULL.
    """
    scale = 10**places
    n = num.cast(WHOLE) * F.lit(scale).cast(WHOLE)
    d = den.cast(WHOLE)
    mag = _floor_div(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    signed = F.when(F.signum(n) * F.signum(d) < 0, -mag).otherwise(mag)
    return F.when(d != 0, (signed / F.lit(scale).cast(WHOLE)).cast(CENTS))


# ---------------------------------------------------------------- time


def wall_clock(ts: str | Column, zone: str) -> Column:
    """Instant (``timestamp``) to the wall-clock time of ``zone`` (``timestamp_ntz``).

    The cast to ``timestamp_ntz`` yields the session-zone wall clock, and ``convert_timezone``
    without a source zone reads it in the session zone again, so the result does not depend
    on the session setting.
    """
    return F.convert_timezone(None, F.lit(zone), col_(ts).cast("timestamp_ntz"))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or wall-clock timestamp."""
    return F.trunc(F.to_date(col_(c)), "month")


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return month_start(wall_clock(ts, "UTC"))


def local_month(ts: str | Column, zone: str) -> Column:
    """First day of the month of an instant as read on the wall clock of ``zone``."""
    return month_start(wall_clock(ts, zone))


def yyyymm_to_date(c: str | Column) -> Column:
    """``YYYYMM`` integer to the first day of that month; NULL in, NULL out."""
    v = col_(c)
    return F.make_date((v / 100).cast("int"), (v % 100).cast("int"), F.lit(1))


def date_at_hhmmsscc(date: str | Column, hhmmsscc: str | Column) -> Column:
    """Date plus an ``HHMMSScc`` integer to a wall-clock timestamp; hundredths are dropped.

    The integer is left-padded to eight digits first, so ``9301500`` is 09:30:15.
    """
    t = F.lpad(col_(hhmmsscc).cast("string"), 8, "0")
    d = col_(date)
    return F.make_timestamp_ntz(
        F.year(d),
        F.month(d),
        F.dayofmonth(d),
        F.substring(t, 1, 2).cast("int"),
        F.substring(t, 3, 2).cast("int"),
        F.substring(t, 5, 2).cast("int"),
    )


# ---------------------------------------------------------------- text and nested values


def kv_lookup(arr: str | Column, key: str, *, ignore_case: bool = False) -> Column:
    """Greatest non-NULL ``value`` among the ``{key, value}`` entries of ``arr`` named ``key``.

    Taking the greatest (string order) value makes repeated keys deterministic, so an owner
    never fans out into several rows.
    """
    wanted = key.lower() if ignore_case else key

    def match(e: Column) -> Column:
        k = F.lower(e["key"]) if ignore_case else e["key"]
        return (k == F.lit(wanted)) & e["value"].isNotNull()

    return F.array_max(F.transform(F.filter(col_(arr), match), lambda e: e["value"]))


def trimmed_long(c: str | Column) -> Column:
    """Text holding a whole number (outer blanks allowed) that fits a ``long``; else NULL."""
    t = F.trim(col_(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("long"))


def normal_email(c: str | Column) -> Column:
    """Email without surrounding white space, in lower case; NULL if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(col_(c), r"^\s+|\s+$", "")), F.lit(""))


def after_first_colon(text: Column) -> Column:
    """Text after the first ``:`` of ``text``; empty when there is none, NULL for NULL."""
    return F.regexp_extract(text, r"^[^:]*:(.*)$", 1)


def note_reference(note: str | Column, line: int) -> Column:
    """Text after the first ``:`` on line ``line`` (1-based) of a note.

    A missing line or colon gives an empty string; a NULL note gives NULL.
    """
    n = col_(note)
    text = F.coalesce(F.get(F.split(n, "\n"), line - 1), F.lit(""))
    return F.when(n.isNotNull(), after_first_colon(text))


def split_tokens(text: Column, sep: str) -> Column:
    """Split on a literal separator and drop empty pieces."""
    import re

    return F.filter(F.split(text, re.escape(sep)), lambda x: x != F.lit(""))
