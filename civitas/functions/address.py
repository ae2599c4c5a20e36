"""Free-text address segmentation into county, district, road, section, lane,
alley, number and floor, as native regular expressions.

The county is recognised by its name or a former name at the start of the cleaned
text. The county list is the small, fixed district dimension, compiled into one
alternation (aliases listed first, so a former name wins where both match) and a
map from the matched text to the county code. The remaining parts are taken in
turn at the front of what is left; since every part is optional and each is the
shortest match at its position, one pattern with seven optional groups takes
exactly the same parts as matching them one after another.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLEAN_PATTERN = r"[\s\p{Z},/，]"
# part name -> pattern of that part at the front of the remaining text
PART_PATTERNS = [
    ("district", r"..*?[鄉鎮市區]"),
    ("road", r".*?[路街道]"),
    ("section", r"[0-9]+段|[一二三四五六七八九]+段"),
    ("lane", r"[0-9]+巷"),
    ("alley", r"[0-9]+弄"),
    ("number", r"[0-9]+(?:-[0-9]+)?(?:之[0-9]+)?號"),
    ("floor", r"B?[0-9]+[樓Ff]"),
]
PARTS = ["county_code"] + [name for name, _ in PART_PATTERNS]
PARTS_PATTERN = "^" + "".join(f"({p})?" for _, p in PART_PATTERNS)


def clean(address: Column) -> Column:
    return F.regexp_replace(address, CLEAN_PATTERN, "")


def county_rule(text: Column, counties: Iterable[tuple[str, str, str | None]]) -> tuple[Column, Column]:
    """(county_code, matched prefix) from (code, name, alias) rows, aliases first."""
    rows = list(counties)
    codes: dict[str, str] = {}
    for code, name, _ in rows:
        if name:
            codes[name] = code
    for code, _, alias in rows:
        if alias:
            codes[alias] = code
    ordered = list(dict.fromkeys([a for _, _, a in rows if a] + [n for _, n, _ in rows if n]))
    if not ordered:
        return F.lit(None).cast("string"), F.lit(None).cast("string")
    pattern = "^(" + "|".join(re.escape(x) for x in ordered) + ")"
    found = F.regexp_extract(text, pattern, 1)
    found = F.when(found != "", found)
    mapping = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(mapping, found), found


def segment(df: DataFrame, address: str, counties: Iterable[tuple[str, str, str | None]],
            out: str = "addr") -> DataFrame:
    """Add struct column ``out`` holding county_code and the seven address parts."""
    res = df.withColumn("_addr_text", clean(F.col(address)))
    code, prefix = county_rule(F.col("_addr_text"), counties)
    res = res.withColumn("_addr_county", code).withColumn("_addr_prefix", prefix)
    rest = F.when(F.col("_addr_county").isNotNull(),
                  F.substring(F.col("_addr_text"), F.length("_addr_prefix") + 1, 1 << 30))
    res = res.withColumn("_addr_rest", rest)
    fields = [F.col("_addr_county").alias("county_code")]
    for i, (name, _) in enumerate(PART_PATTERNS, start=1):
        found = F.regexp_extract(F.col("_addr_rest"), PARTS_PATTERN, i)
        fields.append(F.when(found != "", found).alias(name))
    res = res.withColumn(out, F.struct(*fields))
    return res.drop("_addr_text", "_addr_county", "_addr_prefix", "_addr_rest")
