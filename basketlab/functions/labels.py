"""Band, bucket and label expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketlab.rules import (DEFAULT_BUCKETS, DEFAULT_SEGMENTS, LABEL_MOM, LABEL_MYSTERY,
                             LABEL_PET, LABEL_SINGLE, BucketRules, SegmentRules)


def recency_band(days: Column, rules: SegmentRules = DEFAULT_SEGMENTS) -> Column:
    """The band name for a day gap, NULL when it falls in no band."""
    expr = None
    for band in rules.bands:
        cond = F.lit(True)
        if band.low is not None:
            cond = cond & (days >= band.low)
        if band.high is not None:
            cond = cond & (days <= band.high)
        expr = F.when(cond, band.name) if expr is None else expr.when(cond, band.name)
    return expr.otherwise(F.lit(None).cast("string"))


def bucket_flags(department: Column, rules: BucketRules = DEFAULT_BUCKETS) -> dict[str, Column]:
    """Bucket membership of a department, tested on its lower-cased, unstripped value.

    All four flags are NULL for a NULL department.
    """
    d = F.lower(department)
    mom = d.isin(*rules.mom)
    single = d.isin(*rules.single)
    pet = d.isin(*rules.pet)
    mystery = ~(mom | single | pet)
    return {"mom": mom, "single": single, "pet": pet, "mystery": mystery}


def _exceeds(part: Column, total: Column, share: tuple[int, int]) -> Column:
    """part / total > num / den, exactly, without dividing (total non-zero)."""
    num, den = share
    lhs = part * F.lit(den)
    rhs = total * F.lit(num)
    return F.when(total > 0, lhs > rhs).otherwise(lhs < rhs)


def category_label(mom: Column, single: Column, pet: Column, total: Column,
                   rules: BucketRules = DEFAULT_BUCKETS) -> Column:
    """First rule that holds; a NULL bucket never holds; a zero or NULL total is a mystery."""
    usable = total.isNotNull() & (total != 0)
    return (
        F.when(usable & mom.isNotNull() & _exceeds(mom, total, rules.mom_share), LABEL_MOM)
        .when(usable & single.isNotNull() & _exceeds(single, total, rules.single_share),
              LABEL_SINGLE)
        .when(usable & pet.isNotNull() & _exceeds(pet, total, rules.pet_share), LABEL_PET)
        .otherwise(LABEL_MYSTERY)
    )


def segment_label(total: Column, band: Column, q1: Column, q2: Column, q3: Column,
                  rules: SegmentRules = DEFAULT_SEGMENTS) -> Column:
    """Segment label of a customer total against the quartiles of its group.

    Strict comparisons as doubles; a miss or a missing quartile gives "".
    """
    quartiles = {"q1": q1, "q2": q2, "q3": q3}
    t = total.cast("double")
    expr = None
    for b in rules.bands:
        cond = (band == b.name) & (t > quartiles[b.quartile])
        expr = F.when(cond, b.label) if expr is None else expr.when(cond, b.label)
    return F.coalesce(expr, F.lit(""))
