"""Cross-source order audits against the three sources read in plain Python."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from difflib import SequenceMatcher

import pyarrow.parquet as pq
import pytest

from basketlab.plans import store
from tests import bruteforce as bf


def _rows(base, name, columns):
    return pq.read_table(os.path.join(base, f"{name}.parquet"), columns=columns).to_pylist()


def _text(v):
    return None if v is None else str(v)


def source_pairs(base):
    """(origin, order_id, user_id) as text: history as stored, store as decimal text,
    exports as parsed and stripped."""
    out = [("history", r["order_id"], r["user_id"])
           for r in _rows(base, "order_history", ["order_id", "user_id"])]
    out += [("store", _text(r["order_id"]), _text(r["user_id"]))
            for r in _rows(base, "store_orders", ["order_id", "user_id"])]
    lines = [(r["file_name"], r["line_no"], r["line"])
             for r in _rows(base, "order_exports", ["file_name", "line_no", "line"])]
    records, _ = bf.export_records(lines)
    for _, _, rec, _ in records:
        oid, uid = rec["order_id"], rec["user_id"]
        out.append(("exports", None if oid is None else oid.strip(bf.WS),
                    None if uid is None else uid.strip(bf.WS)))
    return out


@pytest.fixture(params=["odd_dir", "small_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def test_orders_in_multiple_sources(spark, base):
    seen = defaultdict(set)
    for origin, oid, _ in source_pairs(base):
        if oid is not None and oid != "":
            seen[oid].add(origin)
    want = {oid: ("history" in s, "store" in s, "exports" in s, len(s))
            for oid, s in seen.items() if len(s) >= 2}
    got = {r.order_id: (r.in_history, r.in_store, r.in_exports, r.sources)
           for r in store.orders_in_multiple_sources(spark, base).collect()}
    assert got == want


def test_user_id_conflicts(spark, base):
    users = defaultdict(set)
    for _, oid, uid in source_pairs(base):
        oid = None if oid is None else oid.strip(bf.WS)
        uid = None if uid is None else uid.strip(bf.WS)
        if oid and uid:
            users[oid].add(uid)
    want = {oid: sorted(u) for oid, u in users.items() if len(u) >= 2}
    got = {r.order_id: list(r.user_ids) for r in store.user_id_conflicts(spark, base).collect()}
    assert got == want


def test_resent_export_files(spark, base):
    files = defaultdict(list)
    landed = {}
    for r in _rows(base, "order_exports", ["file_name", "landed_at", "line_no", "line"]):
        files[r["file_name"]].append((r["line_no"], r["line"]))
        landed[r["file_name"]] = max(landed.get(r["file_name"], r["landed_at"]), r["landed_at"])
    by_content = defaultdict(list)
    for name, lines in files.items():
        by_content[tuple(line for _, line in sorted(lines))].append(name)
    want = {}
    for names in by_content.values():
        original = min(names, key=lambda n: (landed[n], n))
        for n in names:
            if n != original:
                want[n] = (original, landed[n], len(files[n]))
    got = {r.file_name: (r.original_file, r.landed_at, r.lines)
           for r in store.resent_export_files(spark, base).collect()}
    assert got == want


def _value(v):
    # NaN compares unequal to itself in Python; Spark counts it as one value.
    return "nan" if isinstance(v, float) and v != v else v


def test_data_quality_profile(spark, base):
    from basketlab.plans import reports

    want = {}
    for table in ("store_orders", "order_history"):
        t = pq.read_table(os.path.join(base, f"{table}.parquet"))
        for name in t.column_names:
            values = t.column(name).to_pylist()
            present = [v for v in values if v is not None]
            blanks = sum(1 for v in present if isinstance(v, str) and v.strip(bf.WS) == "")
            want[(table, name)] = (len(values), len(values) - len(present), blanks,
                                   len({_value(v) for v in present}))
    got = {(r.table_name, r.column_name): (r.rows, r.nulls, r.blanks, r.distinct_values)
           for r in reports.data_quality_profile(spark, base).collect()}
    assert got == want


def test_export_file_summary(spark, base):
    from basketlab.plans import ingest

    rows = _rows(base, "order_exports", ["file_name", "landed_at", "line_no", "line"])
    triples = [(r["file_name"], r["line_no"], r["line"]) for r in rows]
    records, malformed = bf.export_records(triples)
    lines, rejects = bf.unpack(bf.export_raw(triples))
    want = {}
    for r in rows:
        f = r["file_name"]
        landed, n = want.get(f, (r["landed_at"], 0))[:2]
        want[f] = (max(landed, r["landed_at"]), n + 1)
    orders = defaultdict(set)
    for f, _, rec, _ in records:
        if rec["order_id"] is not None:
            orders[f].add(rec["order_id"])

    def per_file(items):
        counts = defaultdict(int)
        for f in items:
            counts[f] += 1
        return counts

    n_records = per_file(f for f, *_ in records)
    n_malformed = per_file(f for f, *_ in malformed)
    n_items = per_file(line[0] for line in lines)
    n_rejected = per_file(rej[0] for rej in rejects if rej[3] != "malformed_line")
    want = {f: (landed, n, n_records[f], n_malformed[f], len(orders[f]), n_items[f],
                n_rejected[f]) for f, (landed, n) in want.items()}
    got = {r.file_name: (r.landed_at, r.lines, r.records, r.malformed, r.orders, r.items,
                         r.rejected_items)
           for r in ingest.export_file_summary(spark, base).collect()}
    assert got == want


def test_discover_products(spark, base):
    from basketlab.plans import ingest
    from tests.test_catalog import py_dedupe

    store_rows = _rows(base, "store_orders", None)
    export_rows = [(r["file_name"], r["line_no"], r["line"])
                   for r in _rows(base, "order_exports", ["file_name", "line_no", "line"])]
    lines, _ = bf.unpack(bf.store_raw(store_rows) + bf.export_raw(export_rows))
    pairs = {(line[8], line[9]) for line in lines}
    feed = _rows(base, "catalog_feed", None)
    latest = max(feed, key=lambda d: (d["fetched_at"], d["feed_id"]))
    first = latest["results"][0]["items"] if latest["results"] else []
    items = [(p, *((None, None, None) if it is None else
                   (it["product_name"], it["aisle"], it["department"])))
             for p, it in enumerate(first or [])]
    staged = {(n.upper(), a.upper()) for _, n, a, _ in py_dedupe(items)
              if n is not None and a is not None}
    want = {(p, a) for p, a in pairs
            if p is None or a is None or (p.upper(), a.upper()) not in staged}
    got = [(r.product_name, r.aisle, r.department)
           for r in ingest.discover_products(spark, base).collect()]
    assert all(d is None for _, _, d in got)
    assert len(got) == len(want) and {(p, a) for p, a, _ in got} == want


def best_name(name, candidates):
    """The most similar candidate at 0.6 or more, of equals the greatest."""
    best = (0.6, "")
    for c in candidates:
        m = SequenceMatcher(None, c, name)
        if m.real_quick_ratio() >= best[0] and m.quick_ratio() >= best[0]:
            best = max(best, (m.ratio(), c))
    return best if best[1] else None


def test_repairs_and_coverage(spark, base):
    from basketlab.plans import ingest

    export_rows = [(r["file_name"], r["line_no"], r["line"])
                   for r in _rows(base, "order_exports", ["file_name", "line_no", "line"])]
    lines, rejects = bf.unpack(bf.store_raw(_rows(base, "store_orders", None)) + bf.export_raw(export_rows))
    pairs = {(r.product, r.aisle): r.lines for r in ingest.distinct_products(spark, base).collect()}
    assert pairs == Counter((line[8], line[9]) for line in lines)

    catalog = _rows(base, "product_catalog", ["product_name", "aisle"])
    known = {(r["product_name"].strip(bf.WS).upper(), r["aisle"].strip(bf.WS).upper()) for r in catalog
             if r["product_name"] is not None and r["aisle"] is not None}
    names = {r["product_name"] for r in catalog if r["product_name"] is not None}
    missed = [line for line in lines if line[9] is None or (line[8].upper(), line[9].upper()) not in known]
    best = {name: best_name(name, names) for name in {line[8] for line in missed}}

    changed = defaultdict(list)
    for line in missed:
        if best[line[8]]:
            changed[line[8]].append(line)
    want = {name: (best[name][1], best[name][0], len(ls), len({(x[0], x[1]) for x in ls if x[1] is not None}),
                   _total(x[10] for x in ls), name.upper() == best[name][1].upper())
            for name, ls in changed.items()}
    got = {r.name: tuple(r)[1:] for r in ingest.fuzzy_repair_audit(spark, base).collect()}
    assert got == want

    outcomes = defaultdict(list)
    unmatched = Counter(missed)
    for line in lines:
        found = "exact" if line not in unmatched else "repaired" if best[line[8]] else "no_match"
        outcomes["database" if line[0] == "SQL SERVER" else "file", found].append(line[10])
    for reject in rejects:
        outcomes["database" if reject[0] == "SQL SERVER" else "file", "rejected"].append(None)
    got = {(r.source_kind, r.outcome): (r["items"], r.quantity)
           for r in ingest.catalog_coverage_by_source(spark, base).collect()}
    assert got == {k: (len(v), _total(v)) for k, v in outcomes.items()}


def _total(quantities):
    known = [q for q in quantities if q is not None]
    return sum(known) if known else None
