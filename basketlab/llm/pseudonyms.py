"""Format-preserving pseudonyms for personal data, in DataFrame operations only.

Card numbers, phone numbers, dates, network addresses and mail addresses are
found in a text, validated, and permuted by a keyed Feistel network within
their own format: a card number becomes another valid card number, a date
another date. The permutation depends on the value and the key alone, so equal
values stay linked across documents, and different ones stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names of up to 64 characters and domains of up to 255, as mail allows; both bounds, and
# starting at a word's edge only, keep the search linear in texts of any kind.
MAIL = r"(?<![A-Za-z0-9])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-][A-Za-z0-9.-]{0,251}\.[A-Za-z]{2,63}"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)"
DATE = r"(?<![\d-])(?:19|20)\d\d-[01]\d-[0-3]\d(?![\d-])"
CARD = r"(?<![\dA-Za-z])(?:\d{13,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})(?![\dA-Za-z])"
PHONE = r"(?<![\dA-Za-z])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}(?![\dA-Za-z])"
_ANY = "|".join((MAIL, ADDRESS, DATE, CARD, PHONE))
_OPEN, _CLOSE = "\ue000", "\ue001"  # private-use marks around matches; texts lose theirs first
ROUNDS = 6
_DAYS = 73_049          # from 1900 to 2099, the years that count as dates
_DATE_HALVES = (271, 270)   # their product lies just above that


def _bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _digest(key: str, step: Column, value: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), step.cast("string"), value.cast("string")), 256)


def _number(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")


def _shift(text: Column, digest: Column) -> Column:
    """Each digit or letter moved on within its own kind; all else stays."""
    def one(c: Column, i: Column) -> Column:
        by = F.conv(F.substring(digest, i % 32 * 2 + 1, F.lit(2)), 16, 10).cast("int")
        code = F.ascii(c)
        moved = F.lit(None).cast("string")
        for first, size in ((48, 10), (65, 26), (97, 26)):
            moved = F.when(code.between(first, first + size - 1),
                           F.char((code - first + by) % size + first)).otherwise(moved)
        return F.coalesce(moved, c)

    return F.array_join(F.transform(F.split(text, ""), one), "")


def _permute_text(value: Column, key: str) -> Column:
    """Feistel network over the halves of a string; each round moves one half's characters."""
    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), half).alias("a"),
                     F.substring(value, half + 1, F.length(value)).alias("b"))

    def step(s: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(F.when(even, _shift(s["a"], _digest(key, i, s["b"]))).otherwise(s["a"]).alias("a"),
                        F.when(even, s["b"]).otherwise(_shift(s["b"], _digest(key, i, s["a"]))).alias("b"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step,
                       lambda s: F.concat(s["a"], s["b"]))


def _permute_number(value: Column, key: str, sizes: tuple[int, int]) -> Column:
    """The same over a number below ``sizes[0] * sizes[1]``."""
    a, b = sizes
    start = F.struct(F.floor(value / b).cast("long").alias("a"), (value % b).cast("long").alias("b"))

    def step(s: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(
            F.when(even, (s["a"] + _number(_digest(key, i, s["b"]))) % a).otherwise(s["a"]).alias("a"),
            F.when(even, s["b"]).otherwise((s["b"] + _number(_digest(key, i, s["a"]))) % b).alias("b"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step,
                       lambda s: s["a"] * b + s["b"])


def _luhn(digits: Column) -> Column:
    """The Luhn sum of a string of digits, its last one counted once."""
    def one(c: Column, i: Column) -> Column:
        d = c.cast("int")
        twice = F.when(d > 4, d * 2 - 9).otherwise(d * 2)
        return F.when((F.length(digits) - i) % 2 == 0, twice).otherwise(d)

    return F.aggregate(F.transform(F.split(digits, ""), one), F.lit(0), lambda a, x: a + x)


def _card(digits: Column, key: str) -> Column:
    """All digits but the last are permuted; the last makes the number valid again."""
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    return _bind(_permute_text(body, key), lambda v: F.concat(v, (
        (10 - _luhn(F.concat(v, F.lit("0"))) % 10) % 10).cast("string")))


def _written_like(value: Column, digits: Column) -> Column:
    """``digits`` in the places of the value's own; its separators stay where they are."""
    def step(done: Column, c: Column) -> Column:
        own = c.between("0", "9")
        return F.struct((done["at"] + own.cast("int")).alias("at"), F.concat(done["text"], F.when(
            own, F.substring(digits, done["at"], F.lit(1))).otherwise(c)).alias("text"))

    start = F.struct(F.lit(1).alias("at"), F.lit("").alias("text"))
    return F.aggregate(F.split(value, ""), start, step, lambda done: done["text"])


def _address(value: Column, key: str) -> Column:
    octets = F.split(value, r"\.")
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda a, x: a * 256 + x.cast("long"))
    return _bind(_permute_number(number, key, (65_536, 65_536)), lambda n: F.concat_ws(
        ".", *[(F.floor(n / 256 ** k) % 256).cast("string") for k in (3, 2, 1, 0)]))


def _date(value: Column, key: str) -> Column:
    first = F.lit("1900-01-01").cast("date")
    day = F.datediff(value.try_cast("date"), first)

    def again(n: Column, _: Column) -> Column:
        return F.when(n < _DAYS, n).otherwise(_permute_number(n, key, _DATE_HALVES))

    # a number beyond the last day is permuted on until it is one, which keeps days apart
    moved = F.aggregate(F.sequence(F.lit(1), F.lit(30)), _permute_number(day, key, _DATE_HALVES), again)
    return F.date_add(first, moved.cast("int")).cast("string")


def _pseudonym(value: Column, key: str) -> Column:
    """The value's pseudonym, or the value itself if it isn't what it looks like."""
    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    digits = F.regexp_replace(value, "[^0-9]", "")
    name = F.substring_index(value, "@", 1)
    octets_fit = F.forall(F.split(value, r"\."), lambda x: x.cast("int") < 256)

    def rewritten(new) -> Column:
        # the bare digits are permuted, so a number written in another way stays linked
        return _bind(_bind(digits, new), lambda d: _written_like(value, d))

    phone = F.when(F.length(digits).between(9, 15), rewritten(lambda d: _permute_text(d, key))).otherwise(value)
    return (F.when(F.contains(value, F.lit("@")),
                   F.concat(_permute_text(name, key), F.substring(value, F.length(name) + 1, F.length(value))))
            .when(whole(r"(?:\d{1,3}\.){3}\d{1,3}"),
                  F.when(octets_fit, _address(value, key)).otherwise(value))
            .when(whole(r"\d{4}-\d\d-\d\d"), F.coalesce(_date(value, key), value))
            .when(whole(r"\d(?:[ -]?\d){12,18}"),
                  F.when(_bind(digits, _luhn) % 10 == 0, rewritten(lambda d: _card(d, key))).otherwise(phone))
            .otherwise(phone))


def pseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced, and ``n_replaced``.

    Texts without any, null and empty ones among them, stay as they are. A
    column named ``n_replaced`` is replaced. Whoever holds ``key`` can undo the
    permutation, so keep it like a password.
    """
    plain = F.translate(F.col("text").cast("string"), _OPEN + _CLOSE, "??")
    marked = F.regexp_replace(plain, _ANY, f"{_OPEN}$0{_CLOSE}")
    kept = [c for c in documents.columns if c != "n_replaced"]
    rows = documents.select(F.struct(*kept).alias("row"), marked.alias("marked"))
    rows = rows.withColumn("parts", F.when(F.contains("marked", F.lit(_OPEN)),
                                           F.split("marked", f"[{_OPEN}{_CLOSE}]")))
    rows = rows.withColumn("new", F.transform("parts", lambda p, i: F.when(
        i % 2 == 1, _pseudonym(p, key)).otherwise(p)))
    changed = F.size(F.filter(F.zip_with("parts", "new", lambda a, b: a != b), lambda x: x))
    return rows.select(*[F.coalesce(F.array_join("new", ""), F.col("row.text")).alias("text")
                         if c == "text" else F.col("row").getField(c).alias(c) for c in kept],
                       F.when(F.col("parts").isNull(), 0).otherwise(changed).alias("n_replaced"))
