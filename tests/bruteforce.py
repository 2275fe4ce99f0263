"""Plain-Python versions of the parsing rules, for comparison with the Spark jobs."""

from __future__ import annotations

import csv
import decimal
import re

WS = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())
NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
MISSING = {"", "na", "n/a", "null", "nan"}


def decode(raw: bytes) -> str:
    out = []
    for b in raw:
        try:
            out.append(bytes([b]).decode("cp1252"))
        except UnicodeDecodeError:
            out.append(chr(b))
    return "".join(out)


def split_csv(line: str) -> list[str]:
    return next(csv.reader([line]))


FIELDS = ["order_id", "user_id", "order_number", "order_dow", "order_hour_of_day",
          "days_since_prior_order", "order_detail"]


def export_records(rows):
    """rows: (file_name, line_no, line bytes). Returns (records, malformed)."""
    headers, body = {}, []
    for file_name, line_no, line in rows:
        text = decode(line)
        if line_no == 0:
            headers[file_name] = [h.strip(WS).lower() for h in split_csv(text)]
        elif text != "":
            body.append((file_name, line_no, text))
    records, malformed = [], []
    for file_name, line_no, text in body:
        fields = split_csv(text)
        header = headers.get(file_name)
        if header is None or len(fields) != len(header):
            malformed.append((file_name, line_no, text))
            continue
        rec = {name: (fields[header.index(name)] if name in header else None) for name in FIELDS}
        records.append((file_name, line_no, rec, text))
    return records, malformed


def _missing(t):
    return t is None or t.strip(WS).lower() in MISSING


def _bad(t):
    return not _missing(t) and not NUMBER.match(t.strip(WS))


def _num(t, places):
    if _missing(t) or _bad(t):
        return None
    v = abs(float(t.strip(WS)))
    q = decimal.Decimal(repr(v)).quantize(decimal.Decimal(1).scaleb(-places),
                                          rounding=decimal.ROUND_HALF_UP)
    return q


def unpack(raw):
    """raw: dicts with source, ids, hour, gap (text or None), order_detail, malformed, line.

    Returns (lines, rejects) as lists of tuples in the Spark column order.
    """
    lines, rejects = [], []
    for r in raw:
        if r["malformed"]:
            rejects.append((r["source"], None, None, "malformed_line", r["line"]))
            continue
        detail = r["order_detail"]
        if detail is None or detail.strip(WS) == "":
            rejects.append((r["source"], r["order_id"], None, "null_basket", detail))
            continue
        for pos, item in enumerate(detail.split("~")):
            parts = item.split("|")
            product = parts[0].strip(WS)
            aisle = parts[1].strip(WS) if len(parts) > 1 else None
            qty_text = parts[2] if len(parts) > 2 else None
            qty = _num(qty_text, 2)
            ids = [r[k] for k in ("order_id", "user_id", "order_number", "order_dow")]
            if product == "":
                reason = "empty_product"
            elif _bad(r["hour"]) or _bad(r["gap"]) or _bad(qty_text):
                reason = "bad_number"
            elif qty is not None and qty >= 10000:
                reason = "too_large"
            elif (len(product) > 200 or (aisle is not None and len(aisle) > 100)
                  or any(x is not None and len(x) > 100 for x in ids)):
                reason = "too_long"
            else:
                reason = None
            if reason:
                rejects.append((r["source"], r["order_id"], pos, reason, item))
                continue
            hour = _num(r["hour"], 0)
            gap = _num(r["gap"], 0)
            lines.append((r["source"], *ids, None if hour is None else int(hour),
                          None if gap is None else int(gap), pos, product, aisle, qty))
    return lines, rejects


def store_raw(rows):
    out = []
    for r in rows:
        def txt(v):
            return None if v is None else str(v)

        def dbl(v):
            if v is None:
                return None
            s = repr(float(v))
            return {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}.get(s, s)
        out.append({"source": "SQL SERVER", "order_id": txt(r["order_id"]),
                    "user_id": txt(r["user_id"]), "order_number": txt(r["order_number"]),
                    "order_dow": txt(r["order_dow"]), "hour": dbl(r["order_hour_of_day"]),
                    "gap": dbl(r["days_since_prior_order"]), "order_detail": r["order_detail"],
                    "malformed": False, "line": None})
    return out


def export_raw(rows):
    records, malformed = export_records(rows)
    out = [{"source": f, "malformed": True, "line": text, "order_detail": None}
           for f, _, text in malformed]
    for f, _, rec, text in records:
        out.append({"source": f, "order_id": rec["order_id"], "user_id": rec["user_id"],
                    "order_number": rec["order_number"], "order_dow": rec["order_dow"],
                    "hour": rec["order_hour_of_day"], "gap": rec["days_since_prior_order"],
                    "order_detail": rec["order_detail"], "malformed": False, "line": text})
    return out
