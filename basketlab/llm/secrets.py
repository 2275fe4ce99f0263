"""Secret scan with multipart credential linking, in DataFrame operations only.

Assigned passwords and tokens, access key ids and long hex strings are reported
wherever they stand. Other parts of a credential are too common to report
alone: a random-looking string, an account name, a service address. They are
reported only near a part that completes them, found by an interval join of
the parts within the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.operators.joins import broadcast_if_small
from basketlab.session import materialize

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ASSIGN_LEAST = 6        # characters of an assigned value
# Kinds reported anywhere, in the order in which spans of one start are listed.
BASE = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}
# Kinds reported only with a complement nearby.
WEAK = {
    "account": r"(?i)(?:client_id|access_key_id|user_?name|account_id)[\"']?\x20*[:=]\x20*[\"']?[\w.@-]{3,}",
    "random": r"(?<![A-Za-z0-9/+])[A-Za-z0-9/+]{32,}",   # with both cases and a digit
    "endpoint": r"(?i)(?:https?|postgres|mysql|mongodb|amqp|redis|s3)://[^\s\"'<>]{4,}",
}
KINDS = [*BASE, *WEAK]
ROLE = {"assign": "secret", "access": "identity", "hex": "secret",
        "account": "identity", "random": "secret", "endpoint": "endpoint"}
SCOPE = 300             # characters between parts of one credential, at most

_OPEN, _CLOSE = "\ue000", "\ue001"  # private-use marks around matches; texts lose theirs first
_GROUP = 64             # parts whose lengths are summed together
MASK = "[SECRET]"


def _mark(text: Column, pattern: str) -> Column:
    """The text with a mark before and after each match."""
    return F.regexp_replace(text, pattern, f"{_OPEN}$0{_CLOSE}")


def _total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda a, b: a + b)


def _sums(lengths: Column) -> Column:
    """Sums of whole groups, so that many matches don't each add up all parts before them."""
    return F.transform(F.sequence(F.lit(0), F.floor(F.size(lengths) / _GROUP).cast("int")),
                       lambda g: _total(F.slice(lengths, g * _GROUP + 1, F.lit(_GROUP))))


def _positions(kind: str) -> Column:
    """(start, order, end) of the odd parts; the even ones are the text between matches."""
    parts, lengths, sums = (F.col(f"_{kind}{x}") for x in ("", "_lengths", "_sums"))

    def span(i: Column) -> Column:
        whole = F.floor(i / _GROUP).cast("int")
        start = (_total(F.slice(sums, F.lit(1), whole))
                 + _total(F.slice(lengths, whole * _GROUP + 1, i - whole * _GROUP)))
        return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                        (start + F.get(lengths, i)).alias("end"))

    odd = F.sequence(F.lit(1), F.size(parts) - 1, F.lit(2))
    if kind == "assign":
        odd = F.filter(odd, lambda i: F.length(F.regexp_extract(F.get(parts, i), ASSIGN, 2))
                       >= ASSIGN_LEAST)
    if kind == "random":
        odd = F.filter(odd, lambda i: F.get(parts, i).rlike("[a-z]") & F.get(parts, i).rlike("[A-Z]")
                       & F.get(parts, i).rlike("[0-9]"))
    return F.transform(odd, span)


_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _find(rows: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """A column of spans for each kind."""
    none = F.array().cast(_SPANS)
    rows = rows.withColumns({f"_{k}": _mark(F.col("text"), p) for k, p in kinds.items()})
    rows = rows.withColumns({f"_{k}": F.when(F.contains(f"_{k}", F.lit(_OPEN)),
                                             F.split(f"_{k}", f"[{_OPEN}{_CLOSE}]")) for k in kinds})
    rows = rows.withColumns({f"_{k}_lengths": F.transform(f"_{k}", F.length) for k in kinds})
    rows = rows.withColumns({f"_{k}_sums": _sums(F.col(f"_{k}_lengths")) for k in kinds})
    return rows.withColumns({k: F.coalesce(_positions(k).cast(_SPANS), none) for k in kinds}) \
        .drop(*[f"_{k}{x}" for k in kinds for x in ("", "_lengths", "_sums")])


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, by start and then kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _may_hold(role: str) -> Column:
    """True for texts with a match of any kind of the role, random-looking or not."""
    return F.greatest(*[F.col("text").rlike(p) for k, p in (BASE | WEAK).items() if ROLE[k] == role])


def _linked(parts: DataFrame) -> DataFrame:
    """The weak parts that have their complements within ``SCOPE`` characters of the same text."""
    role = F.get(F.array(*[F.lit(ROLE[k]) for k in KINDS]), F.col("span.kind"))
    parts = parts.select("key", "span", role.alias("role"))
    # every bin from which a part of at most SCOPE characters away can start or end
    around = parts.select("key", F.col("span").alias("other"), F.col("role").alias("other_role"),
                          F.explode(F.sequence(F.floor(F.col("span.start") / SCOPE) - 1,
                                               F.floor(F.col("span.end") / SCOPE) + 1)).alias("bin"))
    gap = F.greatest(F.col("other.start") - F.col("span.end"), F.col("span.start") - F.col("other.end"))

    def beside(rows: DataFrame, wanted: str) -> DataFrame:
        near = around.filter(F.col("other_role") == wanted)
        # a long part may have one complement before its start and another after its end
        rows = rows.withColumn("bin", F.explode(F.sequence(F.floor(F.col("span.start") / SCOPE),
                                                           F.floor(F.col("span.end") / SCOPE))))
        return rows.join(near, (rows["key"] == near["key"]) & (rows["bin"] == near["bin"])
                         & (gap <= SCOPE), "left_semi").drop("bin").distinct()

    weak = parts.filter(F.col("span.kind") >= len(BASE))
    found = beside(weak.filter("role = 'secret'"), "identity").unionByName(
        beside(weak.filter("role = 'identity'"), "secret")).unionByName(
        beside(beside(weak.filter("role = 'endpoint'"), "identity"), "secret"))
    return found.groupBy("key").agg(F.collect_set("span").alias("linked"))


def find_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with ``base`` and ``found``: arrays of (start, kind, end) in code points.

    ``base`` holds the kinds reported anywhere, ``found`` the linked ones too;
    ``kind`` counts in ``KINDS``. A null text has none. Columns named ``base``
    or ``found`` are replaced; repeated rows get the same spans.
    """
    rest = [c for c in documents.columns if c not in ("base", "found")]
    rows = documents.select(F.struct(*rest).alias("row"), F.translate(
        F.coalesce(F.col("text").cast("string"), F.lit("")), _OPEN + _CLOSE, "??").alias("text"))
    rows = _find(rows, BASE)
    rows = rows.withColumn("base", F.array_sort(F.concat(*BASE)))
    keyed = rows.withColumn("key", F.xxhash64(F.col("text"), F.length("text")))
    # every link takes an identity and a secret, each of a base or a weak kind
    weak = _find(keyed.filter(_may_hold("identity") & _may_hold("secret")), WEAK)
    weak = weak.filter(F.size(F.concat(*WEAK)) > 0)
    parts = materialize(weak.select("key", F.explode(F.concat("base", *WEAK)).alias("span"))
                        .distinct())
    linked = broadcast_if_small(materialize(_linked(parts)))
    return (keyed.select("row", "key", "base").join(linked, "key", "left")
            .select("row.*", "base", F.array_sort(F.concat("base", F.coalesce(
                "linked", F.array().cast(_SPANS)))).alias("found")))


def mask_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with every reported span of the text replaced by a mask."""
    def step(done: Column, s: Column) -> Column:
        between = F.substring("text", done["at"] + 1, s["start"] - done["at"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= done["at"], F.concat(done["text"], between, F.lit(MASK)))
                        .otherwise(done["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    masked = F.aggregate("found", start, step, lambda done: F.concat(
        done["text"], F.substring("text", done["at"] + 1, F.length("text"))))
    # all other columns go in one, whose name can't clash with those of the spans
    rest = F.struct(*[F.col(c) for c in documents.columns if c != "text"] or [F.lit(0)])
    found = find_secrets(documents.select(rest.alias("rest"), "text"))
    text = F.when(F.size("found") > 0, masked).otherwise(F.col("text")).alias("text")
    return found.select(*[text if c == "text" else F.col("rest").getField(c).alias(c) for c in documents.columns])


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document the number of spans of each base kind, a digest of those, and all spans."""
    found = find_secrets(documents.select("doc_id", "text"))

    def count(kind: str) -> Column:
        of_kind = F.filter("base", lambda s: s["kind"] == KINDS.index(kind))
        return F.size(of_kind).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE), F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))
