"""Business rules shared by the jobs: code lists, thresholds and default parameters.

Every list below is a value that must match the business definition exactly, so each is written
out plainly in one place and passed to the jobs as a default argument.
"""

from __future__ import annotations

# Reporting day used by the daily reports when none is given.
DEFAULT_AS_OF = "2026-10-31"

# Month number (1-12) on which the fiscal year starts: 1 February.
FISCAL_START_MONTH = 2

# Store types whose stock and sales are not sellable, in the second and first RTV versions.
NON_SELLABLE_STORE_TYPES = ("InterCompany", "Demo", "Defective", "Ticketing", "RTV")
NON_SELLABLE_STORE_TYPES_V1 = ("InterCompany", "Demo", "Defective")

# Warehouse id patterns that mark an intercompany location.
INTERCOMPANY_SUFFIXES = ("90", "99")
INTERCOMPANY_PREFIXES = ("491",)

# Vendor groups: owned stock (normal and foreign purchase), and the groups of each sales level.
OWNED_VENDOR_GROUPS = ("I", "N")
L3_VENDOR_GROUPS = ("M", "F", "INTERCO")
L1_VENDOR_GROUPS = ("C", "N", "I", "H")
L2_VENDOR_GROUPS = ("D", "S")
# Service subclasses that still count as core (L-1) sales.
CORE_SERVICE_SUBCLASSES = ("NAJM CARD", "MAGAZINES")

# Departments reported under the TECH division; all others are LIFESTYLE.
TECH_DEPARTMENTS = ("MUSIC", "ELECTRONICS", "GAMING")

# Item group codes and the long names they stand for.
ITEM_GROUP_NAMES = {
    "N": "NORMAL PURCHASE",
    "I": "PURCHASE FOREIGN",
    "C": "CONSIGNMENT",
    "D": "CONCESSION",
    "H": "DROP-SHIPPING",
    "S": "SERVICE",
    "SERVICE": "SERVICE",
}
# Long item group names of stock reported at level L-1.
L1_STOCK_GROUPS = ("NORMAL PURCHASE", "PURCHASE FOREIGN", "CONSIGNMENT", "DROP-SHIPPING")
OWNED_STOCK_GROUPS = ("NORMAL PURCHASE", "PURCHASE FOREIGN")

# Companies left out of stock rebuilds and planning extracts.
NON_PLANNING_COMPANIES = ("KWT", "JOR", "EGP")
# Companies shown as columns of the closing stock matrix.
MATRIX_COMPANIES = ("UAE", "QAT", "BAH", "OMN", "KAT")

# Provisioning categories of the weekly aged-stock report.
PROVISION_MEDIA_SUBDEPARTMENTS = ("VINYL", "CDS", "CASSETTES", "DVD/BLU-RAY")
PROVISION_HARDWARE_SUBCLASSES = (
    "SMARTPHONES", "LAPTOPS", "TABLETS", "TELEVISIONS", "HOME CONSOLES", "HEADPHONES",
)
PROVISION_NAMED_DEPARTMENTS = ("SERVICES", "ELECTRONICS", "GAMING", "MUSIC", "BOOKS")

# Return-to-vendor thresholds.
RTV_MIN_DAYS_SINCE_RECEIPT = 90
RTV_MIN_UNITS = 5
RTV_MIN_STOCK_USD = 200
RTV_WOC_TIERS = (12, 25)
OPEN_PO_MAX_AGE_DAYS = 45
TRAILING_DAYS = 90
REPURCHASE_WINDOW_DAYS = 15

# FIFO age brackets: upper bound in days (inclusive) of brackets 1 to 5; older stock is bracket 6.
AGE_BRACKET_UPPER_DAYS = (90, 180, 365, 730, 1095)

# Weekend days for the isweekend2 calendar flag.
WEEKEND_DAYS = ("Friday", "Saturday", "Sunday")
