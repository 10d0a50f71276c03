"""Validity rule of parsed cards and the reasons a card is rejected."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtrail.functions.tokenize import EN_DASH

# Checked columns, in the order reasons are reported.  Text checks trim ASCII
# spaces except for milage, which is checked as it is.
TEXT_CHECKS = [
    ("card_id", True),
    ("transmission", True),
    ("engine", True),
    ("drive", True),
    ("milage", False),
]
REASON_ORDER = [name for name, _ in TEXT_CHECKS] + ["price_usd"]


def text_fails(value: Column, trim: bool) -> Column:
    """True when the value is NULL, '' or an en dash (never NULL itself)."""
    v = F.trim(value) if trim else value
    return F.coalesce(v.isin("", EN_DASH), F.lit(True))


def failure_flags() -> dict[str, Column]:
    flags = {name: text_fails(F.col(name), trim) for name, trim in TEXT_CHECKS}
    flags["price_usd"] = F.col("price_usd").isNull()
    return flags


def is_valid() -> Column:
    """True for a card that passes every check; never NULL."""
    fails = failure_flags()
    out = None
    for name in REASON_ORDER:
        out = ~fails[name] if out is None else (out & ~fails[name])
    return out


def rejection_reasons() -> Column:
    """Names of the failed checks, in the fixed order; empty for valid cards."""
    fails = failure_flags()
    return F.array_compact(F.array(*[F.when(fails[n], F.lit(n)) for n in REASON_ORDER]))
