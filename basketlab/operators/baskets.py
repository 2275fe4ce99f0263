"""Unpacking packed baskets into typed order lines, and quarantining bad input.

A raw order carries its basket in one text field: items joined by ``~``, each
item ``product|aisle|quantity``. Unpacking turns every item into its own row
(``posexplode``, no join back to the order) and classifies it in the same
pass, so lines and rejects come from one scan and cover every item once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.measures import (is_bad_stripped, reaches, round_int, round_quantity,
                                         stripped_number)
from basketlab.functions.text import char_len, has_padding, has_text, strip_ws
from basketlab.rules import MAX_AISLE_LEN, MAX_ID_LEN, MAX_PRODUCT_LEN, MAX_QUANTITY, STORE_SOURCE
from basketlab.sources.exports import EXPORT_FIELDS, export_records
from basketlab.sources.store import store_orders_scan
from basketlab.sources.tables import spread

ITEM_SEP = "~"
FIELD_SEP = "|"

LINE_COLUMNS = ["source", "order_id", "user_id", "order_number", "order_dow",
                "order_hour_of_day", "days_since_prior_order", "item_pos", "product", "aisle",
                "add_to_cart_order"]
REJECT_COLUMNS = ["source", "order_id", "item_pos", "reason", "raw"]

# Reasons, in the order they are tested.
MALFORMED_LINE = "malformed_line"
NULL_BASKET = "null_basket"
EMPTY_PRODUCT = "empty_product"
BAD_NUMBER = "bad_number"
TOO_LARGE = "too_large"
TOO_LONG = "too_long"
NO_MATCH = "no_match"


def raw_orders(store: DataFrame | None, exports: DataFrame | None) -> DataFrame:
    """Both sources as one table of raw records, all fields as text.

    Columns: source, order_id, user_id, order_number, order_dow, hour, gap,
    order_detail, malformed, line_text (the decoded export line, else NULL),
    landed_at and line_no (exports only), and sent_at, when this version of the
    order was written or landed.
    """
    parts = []
    if store is not None:
        s = store_orders_scan(spread(store))
        parts.append(s.select(
            "source", "order_id", "user_id", "order_number", "order_dow",
            F.col("order_hour_of_day").cast("string").alias("hour"),
            F.col("days_since_prior_order").cast("string").alias("gap"),
            "order_detail", F.lit(False).alias("malformed"),
            F.lit(None).cast("string").alias("line_text"),
            F.lit(None).cast("timestamp_ntz").alias("landed_at"),
            F.lit(None).cast("int").alias("line_no"), F.col("modified_at").alias("sent_at")))
    if exports is not None:
        e = export_records(spread(exports))
        parts.append(e.select(
            "source", *EXPORT_FIELDS[:4],
            F.col("order_hour_of_day").alias("hour"),
            F.col("days_since_prior_order").alias("gap"),
            "order_detail", "malformed", F.col("text").alias("line_text"), "landed_at",
            "line_no", F.col("landed_at").alias("sent_at")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def newest_orders(raw: DataFrame) -> DataFrame:
    """The newest record of every order id, compared as stripped text.

    The latest sent wins; ties go to the store, then to the greatest file name
    and line. Malformed lines and records without an id are left out. ``max``
    of a struct combines before the shuffle, however often an order was sent.
    """
    rank = ["sent_at", "from_store", "source", "line_no"]
    rest = [c for c in raw.columns if c not in rank]
    return (raw.filter(~F.col("malformed") & (strip_ws("order_id") != ""))
            .withColumn("from_store", F.col("source") == STORE_SOURCE)
            .groupBy(strip_ws("order_id").alias("id"))
            .agg(F.max(F.struct(*rank, *rest)).alias("newest"))
            .select(*[F.col(f"newest.{c}").alias(c) for c in raw.columns]))


def classify_items(raw: DataFrame, item_sep: str = ITEM_SEP,
                   field_sep: str = FIELD_SEP) -> DataFrame:
    """One row per rejected unit or basket item, with ``reason`` NULL for good lines."""
    detail = F.col("order_detail")
    separators = _regex_quote(item_sep), _regex_quote(field_sep)
    empty_basket = detail.isNull() | ~has_text(detail)
    # What holds for the whole order is worked out before its items are unpacked.
    orders = (raw.withColumns({"hour_text": strip_ws("hour"), "gap_text": strip_ws("gap")})
              .withColumns({"hour": stripped_number("hour_text"), "gap": stripped_number("gap_text")})
              .select("source", "order_id", "user_id", "order_number", "order_dow", "landed_at",
                      "line_text", "order_detail",
                      F.when(F.col("malformed"), F.lit(MALFORMED_LINE))
                      .when(empty_basket, F.lit(NULL_BASKET)).alias("unit_reason"),
                      has_padding(detail, *separators).alias("padded"),
                      round_int(F.col("hour")).alias("order_hour_of_day"),
                      round_int(F.col("gap")).alias("days_since_prior_order"),
                      (is_bad_stripped("hour_text", "hour") | is_bad_stripped("gap_text", "gap")
                       | reaches(F.col("hour"), 2**31 - 0.5)
                       | reaches(F.col("gap"), 2**31 - 0.5)).alias("bad_time"),
                      (F.greatest(*[F.coalesce(char_len(c), F.lit(0))
                                    for c in ("order_id", "user_id", "order_number", "order_dow")])
                       > MAX_ID_LEN).alias("long_id")))
    items = F.when(F.col("unit_reason").isNull(), F.split(detail, separators[0], -1))

    def field(n: int) -> F.Column:
        text = F.get("parts", F.lit(n))
        return F.when(F.col("padded"), strip_ws(text)).otherwise(text)

    parts = (orders.select("*", F.posexplode_outer(items).alias("item_pos", "item"))
             .withColumn("parts", F.split(F.col("item"), separators[1], -1))
             .withColumns({"product": field(0), "aisle": field(1), "qty_text": field(2)})
             .withColumn("qty", stripped_number("qty_text")))

    product, aisle = F.col("product"), F.col("aisle")
    too_long = (char_len(product) > MAX_PRODUCT_LEN) | (char_len(aisle) > MAX_AISLE_LEN) | F.col("long_id")
    reason = (F.when(F.col("unit_reason").isNotNull(), F.col("unit_reason"))
              .when(product.isNull() | (product == ""), F.lit(EMPTY_PRODUCT))
              .when(F.col("bad_time") | is_bad_stripped("qty_text", "qty"), F.lit(BAD_NUMBER))
              .when(reaches(F.col("qty"), MAX_QUANTITY), F.lit(TOO_LARGE))
              .when(F.coalesce(too_long, F.lit(False)), F.lit(TOO_LONG)))
    raw_text = (F.when(F.col("unit_reason") == MALFORMED_LINE, F.col("line_text"))
                .when(F.col("unit_reason") == NULL_BASKET, detail)
                .otherwise(F.col("item")))
    # As an exploded column the reason is worked out once an item. A plain column
    # would be again, with all that it needs, in every filter on it.
    return parts.select("*", F.explode(F.array(reason)).alias("reason")).select(
        "source",
        F.when(F.col("unit_reason") == MALFORMED_LINE, F.lit(None).cast("string"))
        .otherwise(F.col("order_id")).alias("order_id"),
        "user_id", "order_number", "order_dow", "order_hour_of_day", "days_since_prior_order",
        F.when(F.col("unit_reason").isNull(), F.col("item_pos").cast("int")).alias("item_pos"),
        "product", "aisle",
        round_quantity(F.col("qty")).try_cast("decimal(6,2)").alias("add_to_cart_order"),
        "reason", raw_text.alias("raw"), "landed_at")


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def order_lines(classified: DataFrame) -> DataFrame:
    """Items that pass every check, as typed order lines."""
    return classified.filter(F.col("reason").isNull()).select(*LINE_COLUMNS)


def order_line_rejects(classified: DataFrame) -> DataFrame:
    """Rejected units with their first failing reason."""
    return classified.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def unpack_order_lines(store: DataFrame | None, exports: DataFrame | None) -> DataFrame:
    """Cleaned, typed order lines of both sources, before catalog matching."""
    return order_lines(classify_items(raw_orders(store, exports)))


def rejects(store: DataFrame | None, exports: DataFrame | None) -> DataFrame:
    """Every raw line or item that cannot be loaded, one reason each."""
    return order_line_rejects(classify_items(raw_orders(store, exports)))
