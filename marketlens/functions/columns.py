"""Column expressions shared by the builders and reports.

All of these are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIVERED = "delivered"

# Mean Earth radius used for great-circle distances, in kilometres.
EARTH_RADIUS_KM = 6371.0


def surrogate_key(*cols: str | Column) -> Column:
    """64-bit key from the text of a natural key: the first 64 bits of its MD5 digest.

    The value depends on the natural key alone, so it is the same in every run,
    partitioning and data part. Null natural keys give a null key.
    """
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    text = parts[0].cast("string") if len(parts) == 1 else F.concat_ws("\u0001", *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 16), 16, -10).cast("bigint")


def purchase_date(col: str = "order_purchase_timestamp") -> Column:
    return F.to_date(F.col(col))


def date_key(date_col: Column) -> Column:
    """yyyymmdd as an integer."""
    return (F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)).cast("int")


def _unscaled(col: Column, scale: int) -> Column:
    """The integer of units of 10^-scale held by an exact numeric column."""
    if scale == 0:
        return col.cast("decimal(38,0)")
    return (col * F.lit(10**scale)).cast("decimal(38,0)")


def round_ratio(num: Column, den: Column, places: int = 2, times: int = 1,
                num_scale: int = 0, den_scale: int = 0) -> Column:
    """times * num / den rounded half away from zero to `places`, exactly, as a double.

    num and den are exact columns (integers or decimals with at most num_scale and
    den_scale decimal places). The rounding is done on integers, so no intermediate
    floating-point or decimal-division rounding can move a result across a boundary.
    Null when den is null or zero, or num is null.
    """
    n = _unscaled(num, num_scale)
    d = _unscaled(den, den_scale)
    a = n * F.lit(times * 10 ** (den_scale + places)).cast("decimal(38,0)")
    b = d * F.lit(10**num_scale).cast("decimal(38,0)")
    a = a.cast("decimal(38,0)")
    b = b.cast("decimal(38,0)")
    m = (F.abs(a) * 2 + F.abs(b)).cast("decimal(38,0)")
    q = (F.abs(b) * 2).cast("decimal(38,0)")
    whole = ((m - m % q) / q).cast("decimal(38,0)")
    signed = F.when((a < 0) != (b < 0), -whole).otherwise(whole)
    value = (signed / F.lit(10**places)).cast("double")
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast("double")).otherwise(value)


def round_money(col: Column, places: int = 2) -> Column:
    """An exact decimal sum rounded half away from zero and returned as a double."""
    return F.round(col, places).cast("double")


def exact_mean(col: str | Column, places: int = 2, scale: int = 0) -> Column:
    """Aggregate: mean of an exact column over non-null values, rounded half away from zero.

    Integers use scale 0; money uses scale 2. Null when no value.
    """
    c = F.col(col) if isinstance(col, str) else col
    return round_ratio(F.sum(c.cast(f"decimal(38,{scale})")), F.count(c), places=places, num_scale=scale)


# Per-order review scores are means (3.5, 4.333...); they are summed as decimals with ten
# places so that the mean over lines is an exact function of the stored doubles.
SCORE_DECIMAL = "decimal(20,10)"


def score_mean(col: str | Column = "review_score", places: int = 2) -> Column:
    """Aggregate: mean of a double score over rows with a value, rounded half away from zero."""
    c = F.col(col) if isinstance(col, str) else col
    return round_ratio(F.sum(c.cast(SCORE_DECIMAL)), F.count(c), places=places, num_scale=10)


def pct(part: Column, whole: Column, places: int = 2) -> Column:
    """100 * part / whole rounded half away from zero; null when whole is zero."""
    return round_ratio(part, whole, places=places, times=100)


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lng2 - lng1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    h = F.least(F.lit(1.0), F.greatest(F.lit(0.0), h))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(h))


def year_month(date_col: Column) -> Column:
    return F.date_format(date_col, "yyyy-MM")
