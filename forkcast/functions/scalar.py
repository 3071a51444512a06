"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status text that marks an order as delivered; compared exactly as stored.
DELIVERED = "Delivered"

# Texts that an export writes for a missing value; they become null on typed reads.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "#N/A")

# How dates are written unless a job is told otherwise.
ISO_DATE = "yyyy-MM-dd"

# Tier labels of the area scorecard and of the market scorecard, best first.
AREA_TIERS = ("Strong Opportunity", "Moderate Opportunity", "High Competition")
MARKET_TIERS = ("High Demand, Low Competition", "Moderate Opportunity", "Saturated Market")

# Gap above which a market is a strong opening; a gap above 0 is a moderate one.
STRONG_GAP = 0.1


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_delivered(status: str | Column = "order_status") -> Column:
    """True only for the exact text ``Delivered``; null for a null status, which filters count as false.

    A plain equality, so the filter is pushed down to the Parquet scan.
    """
    return col_of(status) == F.lit(DELIVERED)


def flag_to_int(c: str | Column) -> Column:
    """Boolean flag to 0/1, null kept."""
    return col_of(c).cast("int")


def yes_no_flag(c: str | Column) -> Column:
    """1 for the exact text ``Yes``, 0 for anything else including null."""
    return F.when(col_of(c) == F.lit("Yes"), F.lit(1)).otherwise(F.lit(0))


def opportunity_tier(gap: str | Column, labels: tuple[str, str, str], strong: float = STRONG_GAP) -> Column:
    """Three bands: gap > strong, gap > 0, else the last label. Both strict."""
    g = col_of(gap)
    return F.when(g > F.lit(strong), F.lit(labels[0])).when(g > F.lit(0.0), F.lit(labels[1])).otherwise(F.lit(labels[2]))


def min_max_scaled(x: str | Column, lo: str | Column, hi: str | Column) -> Column:
    """(x - lo) / (hi - lo); 0 for a zero range, null stays null."""
    xc, loc, hic = col_of(x), col_of(lo), col_of(hi)
    return (
        F.when(xc.isNull(), F.lit(None).cast("double"))
        .when(hic == loc, F.lit(0.0))
        .otherwise((xc - loc).cast("double") / (hic - loc).cast("double"))
    )


def null_tokens(c: str | Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Whole-value missing-value tokens become null; other text is unchanged."""
    cc = col_of(c)
    return F.when(cc.isin(*tokens), F.lit(None).cast("string")).otherwise(cc)


def is_date_text(c: str | Column, date_format: str = ISO_DATE) -> Column:
    """True when the text names a real calendar day exactly as ``date_format`` writes it."""
    return F.coalesce(F.date_format(F.try_to_date(col_of(c), date_format), date_format) == col_of(c), F.lit(False))


def parse_date(c: str | Column, column_name: str, date_format: str = ISO_DATE) -> Column:
    """Parse date text; null stays null, text in any other form than ``date_format`` fails the job."""
    cc = col_of(c)
    return (
        F.when(cc.isNull(), F.lit(None).cast("date"))
        .when(is_date_text(cc, date_format), F.try_to_date(cc, date_format))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"malformed date in column {column_name}: '"), cc, F.lit("'"))).cast("date")
        )
    )


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals by its exact binary value, ties to even.

    ``format_number`` formats the stored double exactly with HALF_EVEN, which is
    how Python's ``round`` behaves; ``round``/``bround`` would first turn the
    double into its shortest decimal text and so misround values like 2.675.
    """
    return F.regexp_replace(F.format_number(col_of(c), digits), ",", "").cast("double")


def fixed_decimals_text(c: str | Column, digits: int) -> Column:
    """Text with exactly ``digits`` decimals and no grouping, ties to even on the stored double."""
    return F.regexp_replace(F.format_number(col_of(c), digits), ",", "")


def grouped_integer_text(c: str | Column) -> Column:
    """An integer with ',' between groups of three digits."""
    return F.format_number(col_of(c).cast("long"), 0)


def safe_pct(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole, null when whole is 0 or null."""
    return F.try_divide(col_of(part).cast("double") * F.lit(100.0), col_of(whole).cast("double"))
