"""Business code rules as Column builders: intercompany stores, sales and stock levels,
item group names, divisions and countries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise import config as cfg


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_intercompany(warehouseid: str | Column) -> Column:
    """True when the warehouse id ends in 90 or 99 or starts with 491; false for NULL."""
    w = _c(warehouseid)
    test = F.lit(False)
    for suffix in cfg.INTERCOMPANY_SUFFIXES:
        test = test | w.endswith(suffix)
    for prefix in cfg.INTERCOMPANY_PREFIXES:
        test = test | w.startswith(prefix)
    return F.coalesce(test, F.lit(False))


def is_true(cond: Column) -> Column:
    """A predicate where NULL (unknown) counts as false."""
    return F.coalesce(cond, F.lit(False))


def sales_level(warehouseid: str | Column, vendorgroup: str | Column, department: str | Column,
                subclass: str | Column) -> Column:
    """Reporting level of a sales line; the first matching rule wins.

    ``department`` is the upper-cased department (hir1) and ``subclass`` is hir4.  A comparison
    with NULL is false, so a line without product attributes falls through to L-1.
    """
    wh, vg, dept, sub = _c(warehouseid), _c(vendorgroup), _c(department), _c(subclass)
    services = F.lit("SERVICES")
    return (
        F.when(is_true(is_intercompany(wh) | vg.isin(*cfg.L3_VENDOR_GROUPS)), "L-3")
        .when(is_true((dept != services) & vg.isin(*cfg.L1_VENDOR_GROUPS)), "L-1")
        .when(is_true((dept == services) & sub.isin(*cfg.CORE_SERVICE_SUBCLASSES)), "L-1")
        .when(is_true((dept != services) & vg.isin(*cfg.L2_VENDOR_GROUPS)), "L-2")
        .when(is_true(vg == "T"), "L-2")
        .when(is_true((dept == services) & sub.isNotNull()
                      & ~sub.isin(*cfg.CORE_SERVICE_SUBCLASSES)), "L-2")
        .otherwise("L-1")
    )


def item_group_name(code: str | Column) -> Column:
    """Long item group name of a code or name; unknown values pass through upper-cased."""
    u = F.upper(_c(code))
    pairs = []
    for key, value in cfg.ITEM_GROUP_NAMES.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), u), u)


def stock_level(storetype: str | Column, item_group: str | Column) -> Column:
    """Level of a stock row from its store type and long item group name."""
    st, g = _c(storetype), _c(item_group)
    return (
        F.when(F.coalesce(st == "InterCompany", F.lit(False)), "L-3")
        .when(F.coalesce(g.isin(*cfg.L1_STOCK_GROUPS), F.lit(False)), "L-1")
        .otherwise("L-2")
    )


def division(hir1: str | Column) -> Column:
    """TECH for music, electronics and gaming departments (any case), else LIFESTYLE."""
    return F.when(F.coalesce(F.upper(_c(hir1)).isin(*cfg.TECH_DEPARTMENTS), F.lit(False)), "TECH") \
        .otherwise("LIFESTYLE")


def country(company: str | Column) -> Column:
    """Reporting country of a company code: KAT is reported as OMN."""
    c = _c(company)
    return F.when(c == "KAT", "OMN").otherwise(c)


def display_store_name(storename: str | Column, warehousename: str | Column) -> Column:
    """Store name as stored, or the warehouse name when it is NULL or blank."""
    n = _c(storename)
    return F.when(F.trim(n) != "", n).otherwise(_c(warehousename))


def not_in(col: str | Column, values) -> Column:
    """``col NOT IN values`` where a NULL value fails the test (as in SQL)."""
    c = _c(col)
    return c.isNotNull() & ~c.isin(*values)
