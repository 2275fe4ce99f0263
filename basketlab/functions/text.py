"""Text keys: Unicode white-space stripping and case-insensitive match keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() treats as white space: ASCII controls
# \t \n \v \f \r, the four information separators, space, NEL, no-break space,
# and the Unicode space separators, line and paragraph separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Strip leading and trailing white space, tabs and no-break spaces included."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def has_text(c: Column | str) -> Column:
    """True when there is anything but white space; only the start is looked at."""
    return F.ltrim(_col(c), F.lit(WHITESPACE)) != ""


def has_padding(c: Column | str, *separators: str) -> Column:
    """True wherever white space borders an end of the text or one of the separators (patterns).

    Looking once at a whole text costs less than stripping each of its fields.
    Some control characters count too: few ranges are tested faster than the exact list.
    """
    blank = r"[\x00-\x20\x7f-\xa0\u1680-\u3000]"
    after = "|".join(f"{s}{blank}" for s in ("^", *separators))
    return F.regexp_instr(_col(c), F.lit(f"{blank}(?:(?={'|'.join(separators)}|\\z)|(?<={after}))")) > 0


def match_key(c: Column | str) -> Column:
    """Case-insensitive match key: full Unicode upper case, as stored (not stripped)."""
    return F.upper(_col(c).cast("string"))


def product_key(c: Column | str) -> Column:
    """Product grouping key for reports: upper-cased and stripped."""
    return F.upper(strip_ws(c))


def department_key(c: Column | str) -> Column:
    """Department grouping key for reports: lower-cased and stripped."""
    return F.lower(strip_ws(c))


def char_len(c: Column | str) -> Column:
    """Length in code points."""
    return F.char_length(_col(c))
