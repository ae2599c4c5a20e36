"""Real-estate trade feed: dates, addresses, clean load, maps and spatial joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civitas.functions import address, dates, geo
from civitas.operators.ordering import global_position
from civitas.sources.tables import read_table

MAX_COUNTIES = 10_000


def trades(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "property_trades")


def county_names(spark: SparkSession, root: str) -> list[tuple[str, str, str | None]]:
    """(county_code, county_name, county_alias) of the district dimension.

    The dimension is a country's county list; its size is checked before it is
    read to the driver to be compiled into expressions.
    """
    c = (read_table(spark, root, "districts")
         .select("county_code", "county_name", "county_alias").distinct())
    rows = c.limit(MAX_COUNTIES + 1).collect()
    if len(rows) > MAX_COUNTIES:
        raise ValueError("county dimension is unexpectedly large")
    kept = [(r[0], r[1], r[2]) for r in rows if r[0] is not None]
    return sorted(kept, key=lambda x: tuple((v is None, v or "") for v in x))


# ---------------------------------------------------------------- dates

def roc_date_normalise(spark: SparkSession, root: str) -> DataFrame:
    """Calendar date of each trade, or null with the rejection reason."""
    d, reason = dates.roc_trade_date(F.col("trade_date_roc"))
    return trades(spark, root).select("trade_id", d.alias("trade_date"), reason.alias("reason"))


def roc_date_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected trade dates with the raw value and reason."""
    d, reason = dates.roc_trade_date(F.col("trade_date_roc"))
    return (trades(spark, root).select("trade_id", F.col("trade_date_roc").alias("raw"),
                                       reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


_ROC_SQL = r"""
WITH t AS (SELECT *, regexp_replace(trade_date_roc, '^\s+|\s+$', '', 'g') AS s FROM property_trades),
p AS (SELECT *, CASE WHEN regexp_full_match(s, '[0-9]{7}') THEN s[1:3]::INT
                     WHEN regexp_full_match(s, '[0-9]{1,3}/[0-9]{1,2}/[0-9]{1,2}') THEN split_part(s, '/', 1)::INT END AS y,
                CASE WHEN regexp_full_match(s, '[0-9]{7}') THEN s[4:5]::INT
                     WHEN regexp_full_match(s, '[0-9]{1,3}/[0-9]{1,2}/[0-9]{1,2}') THEN split_part(s, '/', 2)::INT END AS m,
                CASE WHEN regexp_full_match(s, '[0-9]{7}') THEN s[6:7]::INT
                     WHEN regexp_full_match(s, '[0-9]{1,3}/[0-9]{1,2}/[0-9]{1,2}') THEN split_part(s, '/', 3)::INT END AS d
      FROM t),
q AS (SELECT *, CASE WHEN y >= 1 THEN try_cast(printf('%04d-%02d-%02d', y + 1911, m, d) AS DATE) END AS trade_date FROM p)
"""

ROC_DATE_NORMALISE_SQL = _ROC_SQL + """
SELECT trade_id, trade_date, CASE WHEN y IS NULL THEN 'bad_format' WHEN trade_date IS NULL THEN 'invalid_date' END AS reason FROM q
"""


# ---------------------------------------------------------------- addresses

def standardise_addresses(spark: SparkSession, root: str, df: DataFrame,
                          column: str = "address") -> DataFrame:
    """Add ``addr`` (parsed parts) and ``district_code`` to ``df``."""
    parsed = address.segment(df, column, county_names(spark, root))
    dims = read_table(spark, root, "districts").select(
        F.col("county_code").alias("_d_county"), F.col("district_name").alias("_d_name"),
        "district_code")
    j = parsed.join(dims, (F.col("addr.county_code") == F.col("_d_county"))
                    & (F.col("addr.district") == F.col("_d_name")), "left")
    return j.drop("_d_county", "_d_name")


def address_standardise(spark: SparkSession, root: str) -> DataFrame:
    """Parsed address parts and district code of every trade."""
    t = trades(spark, root).select("trade_id", "address")
    s = standardise_addresses(spark, root, t)
    return s.select("trade_id", F.col("addr.county_code").alias("county_code"),
                    F.col("addr.district").alias("district"), "district_code",
                    *[F.col(f"addr.{p}").alias(p)
                      for p in ("road", "section", "lane", "alley", "number", "floor")])


ADDRESS_STANDARDISE_SQL = r"""
WITH cty AS (SELECT DISTINCT county_code, county_name, county_alias FROM districts WHERE county_code IS NOT NULL),
alts AS (SELECT county_alias AS txt, county_code, 0 AS pri FROM cty WHERE coalesce(county_alias, '') <> ''
         UNION ALL SELECT county_name, county_code, 1 FROM cty WHERE coalesce(county_name, '') <> ''),
pat AS (SELECT '^(' || string_agg(regexp_escape(txt), '|' ORDER BY pri, county_code, txt) || ')' AS p FROM alts),
names AS (SELECT txt, arg_min(county_code, (pri, county_code)) AS code FROM alts GROUP BY txt),
t AS (SELECT trade_id, regexp_replace(address, '[\s\p{Z},/，]', '', 'g') AS txt FROM property_trades),
c AS (SELECT t.trade_id, t.txt, nullif(regexp_extract(t.txt, pat.p, 1), '') AS prefix FROM t, pat),
r AS (SELECT c.trade_id, n.code AS county_code,
        CASE WHEN n.code IS NOT NULL THEN substr(c.txt, length(c.prefix) + 1) END AS rest
      FROM c LEFT JOIN names n ON n.txt = c.prefix),
s AS (SELECT trade_id, county_code, regexp_extract(rest,
        '^(..*?[鄉鎮市區])?(.*?[路街道])?([0-9]+段|[一二三四五六七八九]+段)?([0-9]+巷)?([0-9]+弄)?([0-9]+(?:-[0-9]+)?(?:之[0-9]+)?號)?(B?[0-9]+[樓Ff])?',
        ['district', 'road', 'section', 'lane', 'alley', 'number', 'floor']) AS x FROM r)
SELECT s.trade_id, s.county_code, nullif(x.district, '') AS district, d.district_code,
  nullif(x.road, '') AS road, nullif(x.section, '') AS section, nullif(x.lane, '') AS lane,
  nullif(x.alley, '') AS alley, nullif(x.number, '') AS number, nullif(x.floor, '') AS floor
FROM s LEFT JOIN districts d ON d.county_code = s.county_code AND d.district_name = nullif(x.district, '')
"""


PROPERTY_TRADES_LOAD_SQL = r"""
WITH base AS (SELECT DISTINCT * FROM property_trades),
dt AS (SELECT *, regexp_replace(trade_date_roc, '^\s+|\s+$', '', 'g') AS s FROM base),
ymd AS (SELECT *, CASE WHEN regexp_full_match(s, '[0-9]{7}') THEN [s[1:3], s[4:5], s[6:7]]
                       WHEN regexp_full_match(s, '[0-9]{1,3}/[0-9]{1,2}/[0-9]{1,2}') THEN string_split(s, '/') END AS parts
        FROM dt),
dated AS (SELECT *, CASE WHEN parts[1]::INT >= 1 THEN
            try_cast(printf('%04d-%02d-%02d', parts[1]::INT + 1911, parts[2]::INT, parts[3]::INT) AS DATE) END AS trade_date
          FROM ymd),
cty AS (SELECT DISTINCT county_code, county_name, county_alias FROM districts WHERE county_code IS NOT NULL),
alts AS (SELECT county_alias AS txt, county_code, 0 AS pri FROM cty WHERE coalesce(county_alias, '') <> ''
         UNION ALL SELECT county_name, county_code, 1 FROM cty WHERE coalesce(county_name, '') <> ''),
pat AS (SELECT '^(' || string_agg(regexp_escape(txt), '|' ORDER BY pri, county_code, txt) || ')' AS p FROM alts),
names AS (SELECT txt, arg_min(county_code, (pri, county_code)) AS code FROM alts GROUP BY txt),
a AS (SELECT DISTINCT address, regexp_replace(address, '[\s\p{Z},/，]', '', 'g') AS txt FROM base),
c AS (SELECT a.address, a.txt, nullif(regexp_extract(a.txt, pat.p, 1), '') AS prefix FROM a, pat),
r AS (SELECT c.address, n.code AS county, CASE WHEN n.code IS NOT NULL THEN substr(c.txt, length(c.prefix) + 1) END AS rest
      FROM c LEFT JOIN names n ON n.txt = c.prefix),
sd AS (SELECT address, county, nullif(regexp_extract(rest, '^(..*?[鄉鎮市區])?', 1), '') AS district FROM r),
dc AS (SELECT sd.address, d.district_code FROM sd LEFT JOIN districts d ON d.county_code = sd.county AND d.district_name = sd.district)
SELECT trade_id, county_code, dc.district_code, trade_date, total_price_ntd, area_ping,
  CASE WHEN price_per_ping IS NOT NULL THEN price_per_ping WHEN area_ping > 0 THEN total_price_ntd / area_ping / 10000 END AS unit_price,
  lat, lon
FROM dated LEFT JOIN dc USING (address) WHERE trade_date IS NOT NULL
"""


def address_completeness(parsed: DataFrame) -> DataFrame:
    """Per parsed county: rows and how many have each part (a completeness report)."""
    parts = ["district", "district_code", "road", "section", "lane", "alley", "number", "floor"]
    return (parsed.groupBy("county_code")
            .agg(F.count(F.lit(1)).alias("rows"),
                 *[F.count(F.col(p)).alias(f"{p}_found") for p in parts]))


# ---------------------------------------------------------------- clean load

def clean_trades(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(clean trades, rejected rows) from the raw feed; repeated filings count once."""
    raw = trades(spark, root).distinct()
    d, reason = dates.roc_trade_date(F.col("trade_date_roc"))
    dated = raw.withColumn("trade_date", d).withColumn("reason", reason)
    rejects = dated.where(F.col("reason").isNotNull()).select(
        "trade_id", F.col("trade_date_roc").alias("raw"), "reason")
    ok = standardise_addresses(spark, root, dated.where(F.col("reason").isNull()))
    unit = (F.when(F.col("price_per_ping").isNotNull(), F.col("price_per_ping"))
            .when(F.col("area_ping") > 0,
                  F.col("total_price_ntd") / F.col("area_ping") / 10000))
    clean = ok.select("trade_id", "county_code", "district_code", "trade_date",
                      "total_price_ntd", "area_ping", unit.alias("unit_price"), "lat", "lon")
    return clean, rejects


def property_trades_load(spark: SparkSession, root: str) -> DataFrame:
    """Clean trade table: calendar dates, district codes, unit prices, no repeated filings."""
    return clean_trades(spark, root)[0]


def run_property_trades_load(spark: SparkSession, root: str, out_dir: str) -> None:
    clean, rejects = clean_trades(spark, root)
    clean.write.mode("overwrite").parquet(f"{out_dir}/property_trades_clean")
    rejects.write.mode("overwrite").parquet(f"{out_dir}/property_trades_rejects")


# ---------------------------------------------------------------- maps

BINS = 7


def choropleth_price_bins(spark: SparkSession, root: str) -> DataFrame:
    """Mean price per ping per (year, county) in seven equal-width bins per year.

    Counties come from the district dimension; a county without trades in a year
    counts as 0. The county list is a scalar array exploded per year, so the
    (year x county) frame is built without a cross join.
    """
    d, reason = dates.roc_trade_date(F.col("trade_date_roc"))
    t = (trades(spark, root).select("county_code", "price_per_ping", d.alias("trade_date"))
         .where(F.col("trade_date").isNotNull())
         .withColumn("year", F.year("trade_date")))
    means = t.groupBy("year", "county_code").agg(F.avg("price_per_ping").alias("_mean"))
    counties = (read_table(spark, root, "districts")
                .select(F.sort_array(F.collect_set("county_code"))).scalar())
    frame = (t.select("year").distinct()
             .select("year", F.explode(counties).alias("county_code")))
    v = (frame.join(means, ["year", "county_code"], "left")
         .select("year", "county_code", F.coalesce("_mean", F.lit(0.0)).alias("value")))
    w = Window.partitionBy("year")  # one row per county: bounded by the county list
    lo = F.min("value").over(w)
    span = F.max("value").over(w) - lo
    span = F.when(span <= 0, F.lit(1.0)).otherwise(span)
    b = F.least(F.lit(BINS - 1), F.floor((F.col("value") - lo) / (span / BINS))).cast("int")
    return v.select(F.col("year").cast("int"), "county_code", "value", b.alias("bin"))


CHOROPLETH_PRICE_BINS_SQL = _ROC_SQL + """
, yt AS (SELECT year(trade_date)::INT AS year, county_code, price_per_ping FROM q WHERE trade_date IS NOT NULL),
f AS (SELECT y.year, c.county_code FROM (SELECT DISTINCT year FROM yt) y, (SELECT DISTINCT county_code FROM districts) c),
v AS (SELECT f.year, f.county_code, coalesce((SELECT avg(price_per_ping) FROM yt WHERE yt.year = f.year AND yt.county_code = f.county_code), 0.0) AS value FROM f),
r AS (SELECT *, min(value) OVER (PARTITION BY year) AS lo,
        CASE WHEN max(value) OVER (PARTITION BY year) - min(value) OVER (PARTITION BY year) <= 0 THEN 1.0
             ELSE max(value) OVER (PARTITION BY year) - min(value) OVER (PARTITION BY year) END AS span FROM v)
SELECT year, county_code, value, least(6, floor((value - lo) / (span / 7)))::INT AS bin FROM r
"""


DRILLDOWN_COUNTY = "C05"


def county_drilldown(spark: SparkSession, root: str,
                     county_code: str | None = DRILLDOWN_COUNTY) -> DataFrame:
    """Trades of one county ordered by date (nulls last) and trade id."""
    t = trades(spark, root)
    if not county_code:
        t = t.where(F.lit(False))
    else:
        t = t.where(F.col("county_code") == county_code)
    d, _ = dates.roc_trade_date(F.col("trade_date_roc"))
    t = t.select("trade_id", d.alias("trade_date"), "address", "total_price_ntd")
    ranked = global_position(t, [F.col("trade_date").asc_nulls_last(), F.col("trade_id").asc()],
                             "position")
    return ranked.select("position", "trade_id", "trade_date", "address", "total_price_ntd")


COUNTY_DRILLDOWN_SQL = _ROC_SQL + """
SELECT row_number() OVER (ORDER BY trade_date ASC NULLS LAST, trade_id) AS position, trade_id, trade_date, address, total_price_ntd
FROM q WHERE county_code = 'C05'
"""


# ---------------------------------------------------------------- spatial

ORIGIN = (25.0337, 121.5645)


def distance_column(spark: SparkSession, root: str, lat0: float = ORIGIN[0],
                    lon0: float = ORIGIN[1]) -> DataFrame:
    """Great-circle distance in metres from each trade to (lat0, lon0)."""
    t = trades(spark, root)
    ok = geo.finite(F.col("lat")) & geo.finite(F.col("lon"))
    d = F.when(ok, geo.haversine_m(F.col("lat"), F.col("lon"), F.lit(lat0), F.lit(lon0)))
    return t.select("trade_id", d.alias("distance_m"))


DISTANCE_COLUMN_SQL = """
SELECT trade_id, CASE WHEN isfinite(lat) AND isfinite(lon) THEN
  2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(25.0337 - lat) / 2), 2)
    + cos(radians(lat)) * cos(radians(25.0337)) * pow(sin(radians(121.5645 - lon) / 2), 2)))) END AS distance_m
FROM property_trades
"""


def radius_join(spark: SparkSession, root: str, radius_m: float = 500.0,
                snapshot_month: str = "2025-06-01") -> DataFrame:
    """Every (trade, company) pair within ``radius_m`` metres.

    Companies sit in one grid cell of the radius' size; each trade probes the cells
    around it (wider in longitude at higher latitude), an equi-join on the cell, and
    the exact haversine filter keeps the true pairs. No pair list per group and no
    cross join; dense cells are split by adaptive skew-join handling.
    """
    cell = geo.radius_cell_deg(radius_m)
    t = (trades(spark, root).select("trade_id", F.col("lat").alias("t_lat"),
                                    F.col("lon").alias("t_lon"))
         .where(geo.finite(F.col("t_lat")) & geo.finite(F.col("t_lon"))))
    c = (read_table(spark, root, "companies")
         .where(F.col("snapshot_month") == F.to_date(F.lit(snapshot_month)))
         .select("tax_id", F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"))
         .where(geo.finite(F.col("c_lat")) & geo.finite(F.col("c_lon")))
         .withColumn("cy", F.floor(F.col("c_lat") / cell).cast("long"))
         .withColumn("cx", F.floor(F.col("c_lon") / cell).cast("long")))
    reach = geo.lon_reach(F.col("t_lat"), cell)
    probes = (t.withColumn("cy", F.explode(F.sequence(
                  F.floor(F.col("t_lat") / cell).cast("long") - 1,
                  F.floor(F.col("t_lat") / cell).cast("long") + 1)))
              .withColumn("cx", F.explode(F.sequence(
                  F.floor(F.col("t_lon") / cell).cast("long") - reach,
                  F.floor(F.col("t_lon") / cell).cast("long") + reach))))
    pairs = probes.join(c, ["cy", "cx"])
    dist = geo.haversine_m(F.col("t_lat"), F.col("t_lon"), F.col("c_lat"), F.col("c_lon"))
    return (pairs.withColumn("distance_m", dist).where(F.col("distance_m") <= radius_m)
            .select("trade_id", "tax_id", "distance_m"))


RADIUS_JOIN_SQL = """
WITH t AS (SELECT trade_id, lat, lon FROM property_trades WHERE isfinite(lat) AND isfinite(lon)),
c AS (SELECT tax_id, lat, lon FROM companies WHERE snapshot_month = DATE '2025-06-01' AND isfinite(lat) AND isfinite(lon)),
p AS (SELECT t.trade_id, c.tax_id, 2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(c.lat - t.lat) / 2), 2)
    + cos(radians(t.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - t.lon) / 2), 2)))) AS distance_m
  FROM t JOIN c ON abs(t.lat - c.lat) < 0.01 AND abs(t.lon - c.lon) < 0.02)
SELECT * FROM p WHERE distance_m <= 500
"""


def point_in_polygon_join(spark: SparkSession, root: str, cell_deg: float = 0.02) -> DataFrame:
    """Each trade location with every district polygon containing it (even-odd rule).

    Polygons are spread over the grid cells of their bounding box, points fall in one
    cell, an equi-join on the cell gives candidates and the ray-cast test decides.
    """
    pts = (trades(spark, root).select("trade_id", "lat", "lon")
           .where(geo.finite(F.col("lat")) & geo.finite(F.col("lon")))
           .withColumn("cy", F.floor(F.col("lat") / cell_deg).cast("long"))
           .withColumn("cx", F.floor(F.col("lon") / cell_deg).cast("long")))
    lat = F.transform("boundary", lambda v: v["lat"])
    lon = F.transform("boundary", lambda v: v["lon"])
    polys = (read_table(spark, root, "districts").select("district_code", "boundary")
             .where(F.size("boundary") >= 3)
             .withColumn("cy", F.explode(F.sequence(
                 F.floor(F.array_min(lat) / cell_deg).cast("long"),
                 F.floor(F.array_max(lat) / cell_deg).cast("long"))))
             .withColumn("cx", F.explode(F.sequence(
                 F.floor(F.array_min(lon) / cell_deg).cast("long"),
                 F.floor(F.array_max(lon) / cell_deg).cast("long")))))
    cand = pts.join(polys, ["cy", "cx"])
    inside = geo.point_in_polygon(F.col("lat"), F.col("lon"), F.col("boundary"))
    return cand.where(inside).select("trade_id", "district_code")


POINT_IN_POLYGON_JOIN_SQL = """
WITH p AS (SELECT row_number() OVER () AS rn, trade_id, lat, lon FROM property_trades WHERE isfinite(lat) AND isfinite(lon)),
e AS (SELECT district_code, len(boundary) AS n, unnest(range(1, len(boundary) + 1)) AS i, boundary FROM districts WHERE len(boundary) >= 3),
edges AS (SELECT district_code, boundary[i].lat AS yi, boundary[i].lon AS xi,
            boundary[CASE WHEN i = 1 THEN n ELSE i - 1 END].lat AS yj, boundary[CASE WHEN i = 1 THEN n ELSE i - 1 END].lon AS xj FROM e),
c AS (SELECT p.trade_id, edges.district_code, p.lat, p.lon,
        sum(CASE WHEN ((yi > p.lat) <> (yj > p.lat)) AND p.lon < (xj - xi) * (p.lat - yi) / (yj - yi) + xi THEN 1 ELSE 0 END) AS k
      FROM p, edges GROUP BY p.rn, p.trade_id, edges.district_code, p.lat, p.lon)
SELECT trade_id, district_code FROM c WHERE k % 2 = 1
"""
