"""Column functions checked against known values and plain-Python implementations."""

import datetime as dt
import re
import urllib.parse

import pytest
from pyspark.sql import functions as F

from civitas.functions import dates, geo, ids, text, tokens
from civitas.functions.address import segment


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_tax_id_checksum(spark):
    df = one_col(spark, ["12345675", " 04595257 ", "1234567", "12a45678", "04595258", None])
    shape, strict, valid = ids.tax_id_parts(F.col("v"))
    got = {r["v"]: (r["s"], r["t"], r["ok"]) for r in
           df.select("v", shape.alias("s"), strict.alias("t"), valid.alias("ok")).collect()}
    assert got["12345675"] == (True, False, True)
    assert got[" 04595257 "] == (True, True, True)
    assert got["1234567"] == (False, False, False)
    assert got["12a45678"] == (False, False, False)
    assert got["04595258"][2] is False


def test_national_id_kind_gender_checksum(spark):
    df = one_col(spark, ["A123456789", "a223456781", "A800000014", "AB12345678", "A12345678", "A123456788"])
    kind, gender, valid = ids.national_id_parts(F.col("v"))
    got = {r["v"]: (r["k"], r["g"], r["ok"]) for r in
           df.select("v", kind.alias("k"), gender.alias("g"), valid.alias("ok")).collect()}
    assert got["A123456789"] == ("citizen", "male", True)
    assert got["a223456781"][:2] == ("citizen", "female")
    assert got["AB12345678"] == ("legacy_resident", None, False)
    assert got["A12345678"] == (None, None, False)
    assert got["A123456788"][2] is False


def test_phone_shapes(spark):
    df = one_col(spark, ["02-2281-4290", "0979-453-127", "+886 912 345 678", "(037) 12345",
                         "ext. 445", "0912-34"])
    got = {r["v"]: r["ok"] for r in df.select("v", ids.phone_valid(F.col("v")).alias("ok")).collect()}
    assert got == {"02-2281-4290": True, "0979-453-127": True, "+886 912 345 678": True,
                   "(037) 12345": True, "ext. 445": False, "0912-34": False}


def test_roc_trade_dates(spark):
    df = one_col(spark, ["1130101", "113/2/29", "112/2/29", " 99/12/31 ", "0/1/1", "", None,
                         "2024-01-01", "1131301"])
    d, reason = dates.roc_trade_date(F.col("v"))
    got = {r["v"]: (r["d"], r["r"]) for r in df.select("v", d.alias("d"), reason.alias("r")).collect()}
    assert got["1130101"] == (dt.date(2024, 1, 1), None)
    assert got["113/2/29"] == (dt.date(2024, 2, 29), None)
    assert got["112/2/29"] == (None, "invalid_date")
    assert got[" 99/12/31 "] == (dt.date(2010, 12, 31), None)
    assert got["0/1/1"] == (None, "invalid_date")
    assert got[""] == (None, "bad_format") and got[None] == (None, "bad_format")
    assert got["2024-01-01"] == (None, "bad_format") and got["1131301"] == (None, "invalid_date")


def test_register_dates(spark):
    df = one_col(spark, ["106年1月14日", "101/11/10", "0880901", "/02/30", "112/02/30", None])
    got = {r["v"]: r["d"] for r in df.select("v", dates.roc_register_date(F.col("v")).alias("d")).collect()}
    assert got["106年1月14日"] == dt.date(2017, 1, 14) and got["101/11/10"] == dt.date(2012, 11, 10)
    assert got["0880901"] == dt.date(1999, 9, 1)
    assert got["/02/30"] is None and got["112/02/30"] is None and got[None] is None


def test_timezone_normalise_offsets_gaps_and_folds(spark):
    df = one_col(spark, ["2020-09-10T23:00:00+08:00", "2024-01-01 08:00:00", "2024-01-01T00:00:00Z",
                         "2024-02-30 10:00:00", "", None, "junk"])
    instant, reason = dates.to_utc_instant(F.col("v"), "Asia/Taipei")
    got = {r["v"]: (r["i"], r["r"]) for r in
           df.select("v", instant.alias("i"), reason.alias("r")).collect()}
    assert got["2020-09-10T23:00:00+08:00"][0].replace(tzinfo=None) == dt.datetime(2020, 9, 10, 15)
    assert got["2024-01-01 08:00:00"][0].replace(tzinfo=None) == dt.datetime(2024, 1, 1, 0)
    assert got["2024-02-30 10:00:00"] == (None, "bad_format")
    assert got[""] == (None, "missing") and got[None] == (None, "missing")
    ny = one_col(spark, ["2024-03-10 02:30:00", "2024-11-03 01:30:00"])
    i2, r2 = dates.to_utc_instant(F.col("v"), "America/New_York")
    got2 = {r["v"]: (r["i"], r["r"]) for r in ny.select("v", i2.alias("i"), r2.alias("r")).collect()}
    assert got2["2024-03-10 02:30:00"] == (None, "bad_format")
    assert got2["2024-11-03 01:30:00"][0].replace(tzinfo=None) == dt.datetime(2024, 11, 3, 5, 30)


def _py_decode(s):
    if re.search(r"%(?![0-9A-Fa-f]{2})", s):
        return None
    try:
        return urllib.parse.unquote_to_bytes(s.replace("+", " ")).decode("utf-8")
    except UnicodeDecodeError:
        return None


def test_percent_decode_matches_python(spark):
    values = ["limit=96&where=county%20%3D%20%27%E5%8D%97%27", "a+b", "%zz", "100%", "%E5%8D",
              "%C3%28", "plain", "%EF%BF%BD", "�%41", "%e5%8d%97"]
    decoded, ok = text.percent_decode(F.col("v"))
    for r in one_col(spark, values).select("v", decoded.alias("d"), ok.alias("ok")).collect():
        want = _py_decode(r["v"])
        assert (r["d"], r["ok"]) == (want, want is not None), r["v"]


def test_slug_keys(spark):
    df = one_col(spark, ["Café Prices 2024", "  --Air   Quality!! ", "台北", "Ｆｕｌｌ width", None])
    got = [r["k"] for r in df.select(text.slug_key(F.col("v")).alias("k")).collect()]
    assert got == ["cafe-prices-2024", "air-quality", None, "full-width", None]


def test_big5_unencodable_in_order(spark):
    df = one_col(spark, ["臺北市", "bus 🚌 and 🚇 and 🚌", None])
    got = [r["b"] for r in df.select(text.big5_unencodable(F.col("v")).alias("b")).collect()]
    assert got == [[], ["🚌", "🚇"], None]


def test_regex_matches_are_found_in_one_pass(spark):
    many = one_col(spark, ["ab " * 200_000]).select(text.regex_matches(F.col("v"), "b").alias("m")).first().m
    assert len(many) == 200_000 and many[-1].start == 599_998
    empty = one_col(spark, ["baac"]).select(text.regex_matches(F.col("v"), "a*", 2).alias("m")).first().m
    assert [tuple(m) for m in empty] == [(0, 0, ""), (1, 2, "aa")]


def test_text_after_an_embed_stays():
    assert text.sanitise_html('<p>a</p><embed src="x"><p>b</p>')[0] == "<p>a</p><p>b</p>"


def test_regex_matches_positions_match_python(spark):
    pattern = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
    # made-up addresses for the test
    texts = ["mail a@b.io and 中文c.d@e.org!", "none here", "x@y.zz@q.com", "", "é@f.gh 😀 g@h.ij"]
    got = one_col(spark, texts).select("v", text.regex_matches(F.col("v"), pattern).alias("m")).collect()
    for r in got:
        want = [(m.start(), len(m.group(0)), m.group(0)) for m in re.finditer(pattern, r["v"])]
        assert [(x["start"], x["length"], x["text"]) for x in r["m"]] == want


def test_html_sanitiser():
    # made-up page for the test
    html = ('<p onclick="x()">Hi <a href="javascript:alert(1)">x</a><a href="https://ok">y</a></p>'
            '<script>bad()</script><style>p{}</style><blink>t</blink>')
    out, tags, blocks, attrs, links = text.sanitise_html(html)
    assert "script" not in out and "javascript" not in out and "onclick" not in out
    assert '<a href="https://ok">y</a>' in out and "t" in out
    assert (tags, blocks, attrs, links) == (1, 2, 1, 1)


def test_token_decode(spark):
    import base64
    import json

    def b64(o):
        return base64.urlsafe_b64encode(json.dumps(o).encode()).decode().rstrip("=")
    # made-up token for the test; the signature is not real
    good = f"{b64({'alg': 'HS256', 'typ': 'JWT'})}.{b64({'sub': 'u1', 'iat': 1700000000})}.sig"
    df = one_col(spark, [good, "a.b", "!!.??.x", None])
    got = {r["v"]: r for r in tokens.decode_tokens(df, "v").collect()}
    assert got[good]["alg"] == "HS256" and got[good]["sub"] == "u1" and got[good]["reason"] is None
    assert got["a.b"]["reason"] == "bad_shape" and got[None]["reason"] == "missing"


def test_haversine_known_distances(spark):
    df = spark.createDataFrame([(25.0337, 121.5645, 25.0478, 121.5170),
                                (25.0, 121.0, 22.6, 120.3), (0.0, 0.0, 0.0, 180.0)],
                               "a double, b double, c double, d double")
    got = [r["m"] for r in df.select(geo.haversine_m(F.col("a"), F.col("b"), F.col("c"),
                                                      F.col("d")).alias("m")).collect()]
    assert 4500 < got[0] < 5100 and 270_000 < got[1] < 285_000 and 20_000_000 < got[2] < 20_040_000


def test_point_in_polygon_even_odd(spark):
    square = [(0.0, 0.0), (0.0, 2.0), (2.0, 2.0), (2.0, 0.0)]
    concave = [(0.0, 0.0), (0.0, 4.0), (4.0, 4.0), (4.0, 0.0), (2.0, 2.0)]
    df = spark.createDataFrame([(1.0, 1.0, square), (3.0, 3.0, square), (1.0, 2.0, concave),
                                (3.0, 0.5, concave), (1.0, 1.0, square[:2])],
                               "lat double, lon double, b array<struct<lat:double,lon:double>>")
    got = [r["i"] for r in df.select(geo.point_in_polygon(F.col("lat"), F.col("lon"),
                                                          F.col("b")).alias("i")).collect()]
    assert got == [True, False, True, False, False]


def test_address_segmentation(spark):
    counties = [("C63", "台北市", None), ("C66", "台中市", "台中縣")]
    df = one_col(spark, ["台北市信義區市府路45號5樓", " 台北市，大安區忠孝東路四段153巷5弄12號 ",
                         "台中縣豐原區中正路100號", "地址不詳", "台北市B1F"])
    out = segment(df, "v", counties).select("v", "addr.*").collect()
    got = {r["v"]: tuple(r[c] for c in ("county_code", "district", "road", "section", "lane",
                                         "alley", "number", "floor")) for r in out}
    assert got["台北市信義區市府路45號5樓"] == ("C63", "信義區", "市府路", None, None, None, "45號", "5樓")
    assert got[" 台北市，大安區忠孝東路四段153巷5弄12號 "] == (
        "C63", "大安區", "忠孝東路", "四段", "153巷", "5弄", "12號", None)
    assert got["台中縣豐原區中正路100號"][:3] == ("C66", "豐原區", "中正路")
    assert got["地址不詳"] == (None,) * 8
    assert got["台北市B1F"] == ("C63", None, None, None, None, None, None, "B1F")


def test_json_is_one_value_and_nothing_else(spark):
    from civitas.functions.text import parse_json
    texts = {'{"a":1}': '{"a":1}', ' [1, 2] ': "[1,2]", '"x"': '"x"', '{"a":1} xyz': None, '{"a":1}] x': None,
             '{"a":1},2': None, '{"a":1}{}': None, '{"a":': None, "": None, '{"a":1,"a":2}': '{"a":2}'}
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    got = dict(map(tuple, df.select("t", F.to_json(parse_json("t"))).collect()))
    assert got == texts | {None: None}
