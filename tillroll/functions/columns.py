"""Column expressions shared by batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.config import CANCEL, ORDER, PLAIN_CATEGORY, SHIFT_YEARS
from tillroll.schemas import AMOUNT, PRICE

__all__ = [
    "parse_invoice_date", "parse_iso_time", "coerce_quantity", "coerce_price",
    "coerce_customer_id", "split_code", "split_category", "classify_event",
    "natural_event_id", "shift_years", "time_text", "fallback_event_id",
    "line_amount", "guarded_rate", "repeat_flag", "in_interval", "nulls_last_key",
]

# Landed invoice date layouts, tried in this order on the exact text:
# M/d/yyyy H:mm, M/d/yyyy H:mm:ss, M/d/yy H:mm (year 2000 + yy), yyyy-MM-dd HH:mm:ss.
_MDY_HM = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"
_MDY_HMS = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})\z"
_MDYY_HM = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})\z"
_ISO_SPACE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
# Topic time text: yyyy-MM-ddTHH:mm:ss.
_ISO_T = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _group(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx).cast("int")


def _checked_time(y, mo, d, h, mi, s) -> Column:
    """A zone-free time from parts, or null unless it is a real calendar time."""
    ok = (h <= 23) & (mi <= 59) & (s <= 59)
    return F.when(ok, F.try_make_timestamp_ntz(y, mo, d, h, mi, s))


def _layout(text: Column, pattern: str, year_base: int = 0, seconds: bool = True,
            ymd: bool = False) -> Column:
    if ymd:
        y, mo, d = (_group(text, pattern, i) for i in (1, 2, 3))
    else:
        mo, d, y = (_group(text, pattern, i) for i in (1, 2, 3))
        y = y + F.lit(year_base)
    h, mi = _group(text, pattern, 4), _group(text, pattern, 5)
    s = _group(text, pattern, 6) if seconds else F.lit(0)
    return F.when(text.rlike(pattern), _checked_time(y, mo, d, h, mi, s))


def parse_invoice_date(text: Column) -> Column:
    """Landed invoice date text to a zone-free time; null when no layout reads it."""
    return F.coalesce(
        _layout(text, _MDY_HM, seconds=False),
        _layout(text, _MDY_HMS),
        _layout(text, _MDYY_HM, year_base=2000, seconds=False),
        _layout(text, _ISO_SPACE, ymd=True),
    )


def parse_iso_time(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` text to a zone-free time; null when unreadable."""
    return F.when(text.rlike(_ISO_T), text.try_cast("timestamp_ntz"))


def coerce_quantity(text: Column) -> Column:
    """Signed integer text within int range to int, else null."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("int"))


def coerce_price(text: Column) -> Column:
    """Decimal text to decimal(10,2), rounded half up; null when unreadable or too large."""
    return F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), text.try_cast(PRICE))


def coerce_customer_id(text: Column) -> Column:
    """Whole-number text, optionally with a '.0' fraction, to its digits without leading zeros."""
    digits = F.regexp_extract(text, r"^([0-9]+)(\.0)?\z", 1)
    return F.when(text.rlike(r"^[0-9]+(\.0)?\z"), F.regexp_replace(digits, r"^0+(?=[0-9])", ""))


def split_code(code: Column) -> Column:
    """Product code: an all-digit code unchanged, otherwise without its last character."""
    return F.when(code.rlike(r"^[0-9]+\z"), code).otherwise(F.substring(code, F.lit(1), F.length(code) - 1))


def split_category(code: Column) -> Column:
    """Category: 'ETC' for an all-digit code, otherwise the code's last character."""
    return F.when(code.rlike(r"^[0-9]+\z"), F.lit(PLAIN_CATEGORY)).otherwise(F.right(code, F.lit(1)))


def classify_event(invoice_no: Column) -> Column:
    """'cancel' when the invoice number starts with upper-case C, else 'order'."""
    return F.when(invoice_no.startswith("C"), F.lit(CANCEL)).otherwise(F.lit(ORDER))


def natural_event_id(invoice_no: Column, landed_code: Column) -> Column:
    """Invoice number, '-', then the landed (unsplit) stock code."""
    return F.concat(invoice_no, F.lit("-"), landed_code)


def shift_years(ts: Column, years: int = SHIFT_YEARS) -> Column:
    """Same wall time ``years`` calendar years later; 29 February becomes the 28th."""
    return ts + F.make_ym_interval(F.lit(years), F.lit(0))


def time_text(ts: Column) -> Column:
    """HH:mm:ss text of a time."""
    return F.date_format(ts, "HH:mm:ss")


def fallback_event_id(invoice_no: Column, stock_code: Column, category: Column,
                      customer_id: Column, parsed_ts: Column, event_type: Column) -> Column:
    """Content id: SHA-256 hex of six parts joined by '||', nulls as empty text."""
    parts = [
        invoice_no, stock_code, category, customer_id,
        F.date_format(parsed_ts, "yyyy-MM-dd HH:mm:ss"), event_type,
    ]
    return F.sha2(F.concat_ws("||", *[F.coalesce(p, F.lit("")) for p in parts]), 256)


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """|quantity x unit_price| with null factors as 0, rounded half up to cents."""
    raw = F.coalesce(quantity, F.lit(0)).cast("decimal(10,0)") * F.coalesce(unit_price, F.lit(0).cast(PRICE))
    return F.round(F.abs(raw), 2).cast(AMOUNT)


def guarded_rate(part: Column, total: Column) -> Column:
    """part / total x 100 as a double rounded half up to 2 places; 0 unless total > 0."""
    return F.when(total > 0, F.round(part.cast("double") / total.cast("double") * 100.0, 2)).otherwise(F.lit(0.0))


def repeat_flag(total_order_count: Column) -> Column:
    """1 for a customer with two or more lifetime orders, else 0."""
    return F.when(total_order_count >= 2, F.lit(1)).otherwise(F.lit(0))


def in_interval(ts: Column, start, end) -> Column:
    """start <= ts < end on zone-free times; null times are outside."""
    return (ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz"))


def nulls_last_key(*cols: Column) -> Column:
    """Ordering key over several columns, each ascending with nulls last."""
    parts = []
    for i, c in enumerate(cols):
        parts += [c.isNull().alias(f"n{i}"), c.alias(f"v{i}")]
    return F.struct(*parts)
