"""Money arithmetic: currency conversion, margins and VAT-stripped base prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def usd(amount: str | Column, rate: str | Column = "rate") -> Column:
    """Local amount times the company's USD rate; exact decimal product, NULL without a rate."""
    return _c(amount) * _c(rate)


def line_margin(netsales="netsales", cost="cost", claim="ltclaimamount") -> Column:
    """Net sales minus cost plus vendor claim; NULL when any input is NULL."""
    return _c(netsales) - _c(cost) + _c(claim)


def _unscaled(col: Column) -> Column:
    """A 4-decimal amount as its exact integer count of ten-thousandths."""
    return (col * F.lit(10000)).cast("decimal(38,0)")


def _floor_div(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` of non-negative integers held as decimal(38,0).

    The decimal quotient is rounded at 6 places, so its floor can be one too high when the
    true quotient lies just below an integer; the exact product check takes that back.
    """
    approx = F.floor(a / b).cast("decimal(38,0)")
    return F.when(approx * b > a, approx - F.lit(1)).otherwise(approx)


def base_sales_ex_vat(price="ltbasesalesprice", tax="tax", netsales="netsales", qty="qty") -> Column:
    """``price / (1 + tax / netsales) * qty`` rounded half up to 4 places, as decimal(19,4).

    Equal to ``price * qty * netsales / (netsales + tax)``, computed exactly on the amounts'
    integer ten-thousandths with a rounding integer division, so no intermediate rounding can
    move a value across a half-way point.  NULL when net sales are 0, when ``netsales + tax``
    is 0, or when an input is NULL.
    """
    p, t, n, q = _c(price), _c(tax), _c(netsales), _c(qty)
    num = _unscaled(p) * _unscaled(q) * _unscaled(n)
    den = _unscaled(n + t) * F.lit(10000).cast("decimal(5,0)")
    two = F.lit(2).cast("decimal(1,0)")
    rounded = _floor_div(two * F.abs(num) + F.abs(den), two * F.abs(den))
    signed = rounded * (F.signum(num) * F.signum(den)).cast("decimal(1,0)")
    value = signed.cast("decimal(24,0)") * F.lit(0.0001).cast("decimal(5,4)")
    return F.when((n != 0) & ((n + t) != 0), value).cast("decimal(19,4)")


def unit_base_price_ex_vat_double(price="ltbasesalesprice", tax="tax", netsales="netsales") -> Column:
    """Unit shelf price without VAT as a double; NULL on a zero divisor or NULL input."""
    p, t, n = _c(price).cast("double"), _c(tax).cast("double"), _c(netsales).cast("double")
    return F.when(n != 0, F.try_divide(p * n, n + t))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))
