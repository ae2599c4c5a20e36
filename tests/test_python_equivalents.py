"""Jobs without a SQL statement, compared with plain-Python implementations of their
rules over the sample tables (every row, whole texts)."""

import hashlib
import json
import re
import unicodedata
import urllib.parse

import duckdb
import pytest

from civitas.plans import catalog, ingest, text_jobs, trades
from tests.conftest import data_root


def fetch(sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return con.execute(sql).fetchall()


def _s(v):
    return v if isinstance(v, str) and v != "" else None


def py_ingest(path):
    rows, rejected = [], {}
    for page_id, status, body in fetch(f"SELECT page_id, http_status, body FROM '{path}'"):
        if status == 304:
            continue
        if status != 200:
            rejected[page_id] = "http_status"
            continue
        try:
            doc = json.loads(body)
        except (TypeError, ValueError):
            rejected[page_id] = "invalid_json"
            continue
        if not isinstance(doc, dict) or doc.get("success") is not True:
            rejected[page_id] = "not_successful"
            continue
        result = doc.get("result")
        if not isinstance(result, dict):
            rejected[page_id] = "missing_result"
            continue
        records = result.get("results") or []
        if any(not all(_s(r.get(k)) for k in ("id", "name", "title")) for r in records):
            rejected[page_id] = "record_missing_id_name_title"
            continue
        for pos, r in enumerate(records):
            org = r.get("organization") if isinstance(r.get("organization"), dict) else {}
            cats = [next((_s(g.get(k)) for k in ("title", "display_name", "name") if _s(g.get(k))), None)
                    for g in (r.get("groups") or [])]
            rows.append((page_id, pos, r["id"], r["name"],
                         _s(r.get("license_title")) or _s(r.get("license_id")) or "unspecified",
                         _s(org.get("title")) or _s(org.get("name")), _s(r.get("frequency")),
                         [c for c in cats if c is not None]))
    return sorted(rows), rejected


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_page_ingest_matches_python(spark, sf):
    root = data_root(sf)
    want_rows, want_rejected = py_ingest(f"{root}/landed_pages.parquet")
    got = ingest.catalog_page_ingest(spark, root).collect()
    got_rows = sorted((r["page_id"], r["position"], r["source_id"], r["slug"], r["license"],
                       r["publisher"], r["update_frequency"], list(r["upstream_categories"]))
                      for r in got)
    assert got_rows == want_rows
    _, rejected = ingest.ingest_pages(ingest.pages(spark, root))
    assert {r["page_id"]: r["reason"] for r in rejected.collect()} == want_rejected


def test_domain_routing_matches_python(spark):
    root = data_root("sf0.01")
    domains = sorted(fetch(f"SELECT sort_order, domain_id, name_i18n FROM '{root}/domains.parquet'"))
    names = []
    for _, did, m in domains:
        ordered = [m.get("zh-TW")] + [m[k] for k in sorted(m) if k != "zh-TW"]
        names.append((did, [n.strip() for n in ordered if n and n.strip()]))
    rows = ingest.ingest_pages(ingest.pages(spark, root))[0].collect()
    want = {}
    for r in rows:
        cats = [c.strip() for c in (r["upstream_categories"] or []) if c.strip()]
        want[(r["page_id"], r["position"])] = next(
            (d for d, ns in names if any(n in c or c in n for n in ns for c in cats)), None)
    got = {(r["page_id"], r["position"]): r["domain_id"]
           for r in ingest.catalog_domain_routing(spark, root).collect()}
    assert got == want


def test_export_packing_and_fingerprint_match_python(spark):
    root = data_root("sf0.01")
    budget = 20_000
    pages = catalog.export_pages(catalog._table(spark, root, "datasets"),
                                 catalog._table(spark, root, "domains"), budget).collect()
    slugs = dict(fetch(f"SELECT id, slug FROM '{root}/datasets.parquet'"))
    by_domain = {}
    for r in pages:
        by_domain.setdefault(r["domain_slug"], []).append(r)
    for domain, rs in by_domain.items():
        rs.sort(key=lambda r: (slugs[r["id"]], r["id"]))
        page, used = 1, 0
        for r in rs:
            n = len(r["line"].encode()) + 1
            assert r["line_bytes"] == n
            if used and used + n > budget:
                page, used = page + 1, 0
            used += n
            assert r["page"] == page
    full = sorted(catalog.catalog_export_pages(spark, root).collect(),
                  key=lambda r: (r["domain_slug"], r["page"], slugs[r["id"]], r["id"]))
    doc = "".join(r["line"] + "\n" for r in full).encode()
    fp = catalog.snapshot_fingerprint(spark, root).first()
    assert fp["fingerprint"] == hashlib.sha256(doc).hexdigest()[:16]
    assert fp["lines"] == len(full)
    assert fp["pages"] == len({(r["domain_slug"], r["page"]) for r in full})


def test_slug_keys_match_python(spark):
    root = data_root("sf0.01")

    def key(s):
        if s is None:
            return None
        s = "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c))
        s = s.encode("ascii", "ignore").decode().lower()
        s = re.sub(r"[^a-z0-9]+", "-", s).strip("-")
        return s or None
    titles = dict(fetch(f"SELECT id, title_i18n['en'] FROM '{root}/datasets.parquet'"))
    got = {r["id"]: r["slug_key"] for r in text_jobs.slug_key_build(spark, root).collect()}
    assert got == {i: key(t) for i, t in titles.items()}


def test_percent_decoding_matches_python(spark):
    root = data_root("odd")

    def dec(s):
        if re.search(r"%(?![0-9A-Fa-f]{2})", s):
            return None
        try:
            return urllib.parse.unquote_to_bytes(s.replace("+", " ")).decode("utf-8")
        except UnicodeDecodeError:
            return None
    raw = dict(fetch(f"SELECT DISTINCT id, request_params FROM '{root}/usage_records.parquet' "
                     "WHERE request_params IS NOT NULL"))
    got = {r["id"]: (r["decoded"], r["ok"]) for r in text_jobs.url_decode_quarantine(spark, root).collect()}
    assert got == {i: (dec(s), dec(s) is not None) for i, s in raw.items()}


def test_addresses_match_sequential_python(spark):
    root = data_root("odd")
    parts = [r"..*?[鄉鎮市區]", r".*?[路街道]", r"[0-9]+段|[一二三四五六七八九]+段", r"[0-9]+巷",
             r"[0-9]+弄", r"[0-9]+(?:-[0-9]+)?(?:之[0-9]+)?號", r"B?[0-9]+[樓Ff]"]
    counties = trades.county_names(spark, root)
    prefixes = [(a, c) for c, _, a in counties if a] + [(n, c) for c, n, _ in counties if n]

    def seg(addr):
        t = re.sub(r"[\s,/，]", "", addr or "")
        hit = next(((p, c) for p, c in prefixes if t.startswith(p)), None)
        if hit is None:
            return (None,) * 8
        rest, out = t[len(hit[0]):], [hit[1]]
        for p in parts:
            m = re.match(f"(?:{p})", rest)
            out.append(m.group(0) if m and m.group(0) else None)
            rest = rest[len(m.group(0)):] if m and m.group(0) else rest
        return tuple(out)
    got = trades.address_standardise(spark, root).collect()
    addresses = [a for (a,) in fetch(f"SELECT address FROM '{root}/property_trades.parquet'")]
    def order(t):
        return tuple((x is None, x or "") for x in t)
    want = sorted((seg(a) for a in addresses), key=order)
    cols = ("county_code", "district", "road", "section", "lane", "alley", "number", "floor")
    assert sorted((tuple(r[c] for c in cols) for r in got), key=order) == want
