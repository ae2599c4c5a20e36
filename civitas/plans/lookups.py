"""Published code dictionaries: names for code columns, and batches of searches.

A dictionary is a set of entries with a code, a name and aliases. A column is enriched by a
left equi-join on the code. Searches meet the entries through an index of code prefixes and
pairs of neighbouring characters, so that a batch is one equi-join as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civitas.functions.ids import trim_ws
from civitas.plans.trades import address_standardise
from civitas.sources.tables import read_table

SEARCH_LIMIT = 20


def _ascii_lower(c: Column | str) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def dictionaries(spark: SparkSession, root: str) -> DataFrame:
    """``dictionary, entry_id, code, name, aliases`` of all published entries."""
    return read_table(spark, root, "tool_inputs").where("tool = 'code_entry' AND value IS NOT NULL").select(
        F.col("argument").alias("dictionary"), F.col("input_id").alias("entry_id"), F.col("value").alias("code"), "name", "aliases")


def enrich(df: DataFrame, column: str, dictionary: DataFrame, name: str,
           out: str) -> DataFrame:
    """Add ``out`` = the dictionary name of ``column`` (exact code), null when unknown."""
    entries = dictionary.where(F.col("dictionary") == name).select(
        F.col("code").alias(f"_{out}_code"), F.col("name").alias(out))
    return df.join(entries, df[column] == F.col(f"_{out}_code"), "left").drop(f"_{out}_code")


def unmatched_codes(df: DataFrame, column: str, label: str) -> DataFrame:
    """Distinct non-null codes of ``column`` with no dictionary entry, with row counts."""
    return (df.where(F.col(column).isNotNull() & F.col(label).isNull())
            .groupBy(F.col(column).alias("code")).agg(F.count(F.lit(1)).alias("rows")))


def code_dictionary_enrich(spark: SparkSession, root: str) -> DataFrame:
    """County and district of each property trade with their names in the published dictionaries."""
    trades = address_standardise(spark, root).select("trade_id", "county_code", "district_code")
    entries = dictionaries(spark, root)
    return enrich(enrich(trades, "county_code", entries, "county", "county_name"), "district_code", entries, "district", "district_name")


# ---------------------------------------------------------------- search

def _pieces(text: Column, length: int) -> Column:
    """Each character of ``text`` with those after it, up to ``length`` in all."""
    places = F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1)))
    return F.transform(places, lambda i: F.concat(F.lit("name:"), F.substring(text, i, F.lit(length))))


def _search_index(entries: DataFrame) -> DataFrame:
    """``entries`` once per key: every prefix of the code, every single character and pair in names and aliases."""
    folded = entries.withColumn("_code", _ascii_lower("code")).withColumn(
        "_names", F.transform(F.array_compact(F.concat(F.array("name"), F.coalesce("aliases", F.array().cast("array<string>")))), _ascii_lower))
    prefixes = F.transform(F.sequence(F.lit(1), F.greatest(F.char_length("_code"), F.lit(1))),
                           lambda i: F.concat(F.lit("code:"), F.substring("_code", F.lit(1), i)))
    names = F.flatten(F.transform("_names", lambda x: F.concat(_pieces(x, 1), _pieces(x, 2))))
    return folded.withColumn("key", F.explode(F.array_distinct(F.concat(prefixes, names))))


def search_codes(searches: DataFrame, entries: DataFrame, limit: int = SEARCH_LIMIT) -> DataFrame:
    """``input_id, hit, code, name``: what each of ``searches`` (``input_id, dictionary, value``) finds.

    An entry is found by the start of its code or by any part of its name or aliases, whatever
    the case of A to Z. Entries come in their published order, up to ``limit``. An empty search
    finds nothing.
    """
    asked = searches.withColumn("_asked", _ascii_lower(trim_ws(F.col("value")))).where("_asked != ''")
    keys = F.array(F.concat(F.lit("code:"), "_asked"), F.concat(F.lit("name:"), F.substring("_asked", 1, 2)))
    met = asked.select("input_id", "dictionary", "_asked", F.explode(keys).alias("key")).join(_search_index(entries), ["dictionary", "key"])
    hits = met.where(F.startswith("_code", "_asked") | F.exists("_names", lambda x: F.contains(x, F.col("_asked"))))
    # a window over what one search finds: at most one dictionary
    place = F.row_number().over(Window.partitionBy("input_id").orderBy("entry_id"))
    return (hits.dropDuplicates(["input_id", "entry_id"]).withColumn("hit", place).where(F.col("hit") <= limit)
            .select("input_id", "hit", "code", "name"))


def _searches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tool_inputs").where("tool = 'search_codes' AND value IS NOT NULL").select(
        "input_id", F.col("argument").alias("dictionary"), "value")


def code_dictionary_search(spark: SparkSession, root: str, limit: int = SEARCH_LIMIT) -> DataFrame:
    """Answer all searches sent to the published code dictionaries."""
    return search_codes(_searches(spark, root), dictionaries(spark, root), limit)


def searches_without_hits(spark: SparkSession, root: str) -> DataFrame:
    """The searches that find nothing, or name no dictionary."""
    return _searches(spark, root).join(code_dictionary_search(spark, root, 1), "input_id", "left_anti")


CODE_DICTIONARY_SEARCH_SQL = r"""
WITH e AS (SELECT argument, input_id, value AS code, name,
        translate(value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lc,
        list_transform(list_append(coalesce(aliases, []), name), lambda x: translate(x, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS ln
      FROM tool_inputs WHERE tool = 'code_entry' AND value IS NOT NULL),
q AS (SELECT input_id, argument, translate(regexp_replace(value, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS v
      FROM tool_inputs WHERE tool = 'search_codes' AND value IS NOT NULL),
h AS (SELECT q.input_id, e.code, e.name, row_number() OVER (PARTITION BY q.input_id ORDER BY e.input_id)::INT AS hit
      FROM q JOIN e ON q.argument = e.argument AND q.v <> '' AND (starts_with(e.lc, q.v) OR len(list_filter(e.ln, lambda x: contains(x, q.v))) > 0))
SELECT input_id, hit, code, name FROM h WHERE hit <= 20
"""
