"""Business rules: customer buckets, recency bands, labels and thresholds.

All of these are parameters of the operators that use them; the values here
are the defaults the warehouse has always used.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Department names (lower-cased) that count toward each customer bucket.
# "canned goods" is deliberately in both the single and the pet list.
MOM_DEPARTMENTS = ("dairy eggs", "bakery", "household", "babies")
SINGLE_DEPARTMENTS = ("canned goods", "meat seafood", "alcohol", "snacks", "beverages")
PET_DEPARTMENTS = ("canned goods", "pets", "frozen")

# Category labels, in the order their rules are tried.
LABEL_MOM = "Mom"
LABEL_SINGLE = "Single"
LABEL_PET = "Pet Friendly"
LABEL_MYSTERY = "A complete mystery"


@dataclass(frozen=True)
class BucketRules:
    """Department lists per bucket and the share a bucket must strictly exceed."""

    mom: tuple[str, ...] = MOM_DEPARTMENTS
    single: tuple[str, ...] = SINGLE_DEPARTMENTS
    pet: tuple[str, ...] = PET_DEPARTMENTS
    # Share thresholds as exact fractions (numerator, denominator).
    mom_share: tuple[int, int] = (1, 2)
    single_share: tuple[int, int] = (3, 5)
    pet_share: tuple[int, int] = (3, 10)


DEFAULT_BUCKETS = BucketRules()

# Recency bands by days since the prior order: (label, lowest day, highest day).
# Days 8 and 9, and a missing gap, fall in no band.
BAND_YGAFIM = "YGAFIM"
BAND_BCB = "BCB"
BAND_SO = "SO"


@dataclass(frozen=True)
class Band:
    name: str
    low: int | None
    high: int | None
    quartile: str  # which basket quartile a customer must exceed
    label: str


@dataclass(frozen=True)
class SegmentRules:
    bands: tuple[Band, ...] = field(
        default_factory=lambda: (
            Band(BAND_YGAFIM, None, 7, "q3", "You've Got a Friend in Me"),
            Band(BAND_BCB, 10, 19, "q2", "Baby come Back"),
            Band(BAND_SO, 20, None, "q1", "Special Offers"),
        )
    )


DEFAULT_SEGMENTS = SegmentRules()

# Fuzzy name repair: the inclusive similarity cutoff.
FUZZY_CUTOFF = 0.6

# Column length limits of the warehouse tables.
MAX_PRODUCT_LEN = 200
MAX_AISLE_LEN = 100
MAX_DEPARTMENT_LEN = 100
MAX_ID_LEN = 100
MAX_QUANTITY = 10000  # quantities must stay below this (decimal(6,2))

# The label the store database source carries on its staged lines.
STORE_SOURCE = "SQL SERVER"
