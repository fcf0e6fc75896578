"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from the end of a vendor price symbol before it is
# matched against ledger tickers: any trailing run of '.', 'T' and 'O'.
# This is a character-set strip, not a suffix strip, so XQV.TO becomes XQV,
# but ABCT.TO becomes ABC and MSFT becomes MSF.
TRIMMED_CHARS_PATTERN = r"[.TO]+$"

# The Toronto listing suffix, removed by the suffix rule.
LISTING_SUFFIX_PATTERN = r"\.TO$"

# White space at either end of a text value (Java regex classes).
EDGE_SPACE_PATTERN = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ticker_chars(c: Column | str) -> Column:
    """Vendor symbol to ledger ticker by stripping trailing '.', 'T', 'O'."""
    return F.regexp_replace(_col(c), TRIMMED_CHARS_PATTERN, "")


def strip_listing_suffix(c: Column | str) -> Column:
    """Vendor symbol to ledger ticker by removing a final '.TO' only."""
    return F.regexp_replace(_col(c), LISTING_SUFFIX_PATTERN, "")


def normalize_price_ticker(c: Column | str, rule: str = "trim_chars") -> Column:
    """Apply the chosen price-ticker rule: ``trim_chars`` (default) or ``suffix``."""
    if rule == "trim_chars":
        return trim_ticker_chars(c)
    if rule == "suffix":
        return strip_listing_suffix(c)
    raise ValueError(f"unknown ticker rule {rule!r}")


def trim_space(c: Column | str) -> Column:
    """Remove white space (not only blanks) from both ends."""
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def tidy_ticker(c: Column | str) -> Column:
    """Trim white space and upper-case; empty text becomes null."""
    t = F.upper(trim_space(c))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def tidy_symbol(c: Column | str) -> Column:
    """Watchlist symbol cleanup: trimmed and upper-cased."""
    return F.upper(trim_space(c))


def round2(c: Column | str) -> Column:
    """Round to 2 decimals half to even on value x 100, turning -0.0 into 0.0.

    ``rint`` on the scaled double matches NumPy's ``round(2)``; ``bround``
    would round the decimal text of the double instead (0.575 -> 0.58).
    """
    return F.rint(_col(c) * 100.0) / 100.0 + F.lit(0.0)


def ex_day(c: Column | str) -> Column:
    """Calendar day in the first 10 characters of a dividend date text.

    Any time or UTC offset after the date is ignored, so the day never shifts
    with the session time zone; text that is not a date gives null.
    """
    return F.try_to_date(F.substring(_col(c), 1, 10), "yyyy-MM-dd")


def calendar_day(c: Column | str) -> Column:
    """Calendar day of a local (zone-less) timestamp."""
    return F.to_date(_col(c))


def snapshot_label(kind: Column | str, ticker: Column | str,
                   first_date: Column | str, period: str = "max") -> Column:
    """File label ``{kind}_{ticker}_{first date}_{period}.csv``."""
    return F.format_string(
        "%s_%s_%s_%s.csv", _col(kind), _col(ticker),
        F.date_format(_col(first_date), "yyyy-MM-dd"), F.lit(period))


def month_start(c: Column | str) -> Column:
    return F.trunc(_col(c), "month").cast("date")


def safe_pct(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(numerator * 100.0, denominator), F.lit(0.0))
