"""Text jobs over the catalogue, the usage log, documents and crawled pages."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions import formats, ids, text
from civitas.functions.formats import decode_base64_text, decode_hex_text
from civitas.functions.json_path import select, steps
from civitas.functions.json_text import Number, cell_text, decoded
from civitas.functions.tokens import decode_tokens
from civitas.operators.ordering import frozen
from civitas.sources.tables import read_table

EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
MATCH_CAP = 1024


def slug_key_build(spark: SparkSession, root: str) -> DataFrame:
    """ASCII URL key from each dataset's English title, with a collision flag."""
    ds = read_table(spark, root, "datasets").select(
        "id", text.slug_key(F.try_element_at("title_i18n", F.lit("en"))).alias("slug_key"))
    shared = (ds.where(F.col("slug_key").isNotNull()).groupBy("slug_key")
              .agg(F.count_distinct("id").alias("_ids")))
    return (ds.join(shared, "slug_key", "left")
            .select("id", "slug_key", F.coalesce(F.col("_ids") > 1, F.lit(False)).alias("collision")))


def big5_roundtrip_check(spark: SparkSession, root: str) -> DataFrame:
    """Titles and descriptions (zh-TW) holding characters Big5 cannot represent."""
    ds = read_table(spark, root, "datasets")
    pairs = ds.select("id", F.explode(F.array(
        F.struct(F.lit("title_i18n").alias("column_name"),
                 F.try_element_at("title_i18n", F.lit("zh-TW")).alias("value")),
        F.struct(F.lit("description_i18n").alias("column_name"),
                 F.try_element_at("description_i18n", F.lit("zh-TW")).alias("value")),
    )).alias("p")).select("id", "p.column_name", "p.value").where(F.col("value").isNotNull())
    checked = pairs.select("id", "column_name", text.big5_unencodable("value").alias("bad_chars"))
    return checked.where(F.size("bad_chars") > 0)


def big5_counts(checked: DataFrame) -> DataFrame:
    """Rows with unrepresentable characters per column (the per-column report)."""
    return checked.groupBy("column_name").agg(F.count(F.lit(1)).alias("rows"))


def url_decode_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Percent-decoded request parameters per usage id, with an ok flag."""
    u = (read_table(spark, root, "usage_records").select("id", "request_params")
         .where(F.col("request_params").isNotNull()).dropDuplicates(["id"]))
    decoded, ok = text.percent_decode(F.col("request_params"))
    return u.select("id", decoded.alias("decoded"), ok.alias("ok"))


def regex_match_extract(spark: SparkSession, root: str, pattern: str = EMAIL_PATTERN,
                        cap: int = MATCH_CAP) -> DataFrame:
    """All non-overlapping matches of ``pattern`` in each document, first ``cap`` kept."""
    docs = read_table(spark, root, "documents").select("doc_id", "text") \
        .where(F.col("text").isNotNull())
    m = docs.select("doc_id", text.regex_matches(F.col("text"), pattern, cap + 1).alias("m"))
    m = m.select("doc_id", (F.size("m") > cap).alias("truncated"),
                 F.posexplode(F.slice("m", 1, cap)).alias("pos", "x"))
    return m.select("doc_id", (F.col("pos") + 1).cast("int").alias("match_no"),
                    F.col("x.start").alias("start"), F.col("x.length").alias("length"),
                    F.col("x.text").alias("text"), "truncated")


REGEX_MATCH_EXTRACT_SQL = r"""
WITH d AS (SELECT doc_id, regexp_extract_all(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') AS m,
                  string_split_regex(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') AS p
           FROM documents WHERE text IS NOT NULL),
e AS (SELECT doc_id, m, p, unnest(range(1, least(len(m), 1024) + 1)) AS i FROM d WHERE len(m) > 0)
SELECT doc_id, i::INT AS match_no,
  (list_sum(list_transform(p[1:i], lambda x: length(x)))
   + coalesce(list_sum(list_transform(m[1:i - 1], lambda x: length(x))), 0))::INT AS start,
  length(m[i])::INT AS length, m[i] AS text, len(m) > 1024 AS truncated
FROM e
"""


def html_clean(spark: SparkSession, root: str) -> DataFrame:
    """Each crawled page sanitised to allow-listed tags, with counts of what was removed."""
    p = read_table(spark, root, "pages").select("page_id", "url", "html")
    c = p.select("page_id", "url", text.clean_html("html").alias("c"))
    return c.select("page_id", "url", F.col("c.html").alias("clean_html"),
                    "c.removed_tags", "c.removed_blocks", "c.removed_attributes",
                    "c.removed_links")


def format_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each number sent for checking has the published format of its kind.

    Airport codes are looked up in the published code entries of the same table.
    """
    inputs = read_table(spark, root, "tool_inputs")
    airports = (inputs.where("tool = 'code_entry' AND argument = 'airport' AND length(value) = 3")
                .select(F.col("value").alias("airport")).distinct())
    checks = {"invoice": formats.invoice_valid, "taipower": formats.taipower_valid, "water_meter": formats.water_meter_valid,
              "phone": ids.phone_valid, "license_plate": formats.plate_valid, "credit_card": formats.luhn_valid,
              "iban": formats.iban_valid}
    rows = (inputs.where((F.col("tool") == "validate_format") & F.col("value").isNotNull()
                         & F.col("argument").isin(*checks, "iata_airport"))
            .select("input_id", F.col("argument").alias("kind"), ids.trim_ws(F.col("value")).alias("value")))
    code = F.when(F.col("kind") == "iata_airport", F.upper("value"))
    valid = F.coalesce(*[F.when(F.col("kind") == kind, check(F.col("value"))) for kind, check in checks.items()],
                       F.col("airport").isNotNull())
    return rows.join(airports, code == F.col("airport"), "left").select("input_id", "kind", valid.alias("valid"))


# ---------------------------------------------------------------- encoded values

def encoded_value_decode(spark: SparkSession, root: str) -> DataFrame:
    """Text of each base64 and hexadecimal value sent for decoding; null, and not ok, if it isn't valid."""
    sent = read_table(spark, root, "tool_inputs").where("tool IN ('decode_base64', 'decode_hex') AND value IS NOT NULL")
    value = F.col("value")
    decoded = F.when(F.col("tool") == "decode_hex", decode_hex_text(value)).otherwise(decode_base64_text(value, F.col("argument") == "url_safe"))
    return sent.select("input_id", decoded.alias("decoded")).withColumn("ok", F.col("decoded").isNotNull())


def run_encoded_value_decode(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the decoded texts and, apart from them, the values that don't decode."""
    result = encoded_value_decode(spark, root)
    result.where("ok").write.mode("overwrite").parquet(f"{out_dir}/decoded_values")
    values = read_table(spark, root, "tool_inputs").select("input_id", "tool", "argument", "value")
    values.join(result.where("NOT ok").select("input_id"), "input_id", "left_semi").write.mode("overwrite").parquet(f"{out_dir}/decoding_rejects")
    return spark.read.parquet(f"{out_dir}/decoded_values")


# ---------------------------------------------------------------- JSON paths

def _matches_of_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = {dict: "object", list: "array", str: "string", Number: "number", bool: "boolean", type(None): "null"}
    for batch in batches:
        rows = []
        for input_id, path, text in zip(*(c.to_pylist() for c in batch.columns)):
            try:
                steps(path)
            except ValueError:
                rows.append((input_id, None, None, None, "path"))
                continue
            try:
                found = select(decoded(text), path)
                rows += [(input_id, k, names[type(v)], cell_text(v) if v is not None else "null", None) for k, v in enumerate(found)]
            except (ValueError, RecursionError):
                rows.append((input_id, None, None, None, "document"))
        if rows:
            columns = zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names=["input_id", "match_no", "type", "value", "reason"])


def path_matches(documents: DataFrame) -> DataFrame:
    """``input_id, match_no, type, value, reason`` for ``documents`` (``input_id, path, document``).

    One row per value that a document's own path selects, from 0 in the order of the document.
    A document that isn't JSON, or a path of another form, gives one row with a ``reason``.
    """
    return documents.select("input_id", "path", "document").mapInArrow(
        _matches_of_paths, "input_id long, match_no long, type string, value string, reason string")


def _sent_documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tool_inputs").where("tool = 'json_path' AND value IS NOT NULL AND argument IS NOT NULL").select(
        "input_id", F.col("argument").alias("path"), F.col("value").alias("document"))


def json_path_extract(spark: SparkSession, root: str) -> DataFrame:
    """What the paths sent with JSON documents select in them."""
    return path_matches(_sent_documents(spark, root)).where("reason IS NULL").drop("reason")


def run_json_path_extract(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the selected values and, apart from them, documents and paths that aren't valid."""
    sent = _sent_documents(spark, root)
    found = frozen(path_matches(sent))
    found.where("reason IS NULL").drop("reason").write.mode("overwrite").parquet(f"{out_dir}/path_matches")
    sent.join(found.where("reason IS NOT NULL").select("input_id", "reason"), "input_id").write.mode("overwrite").parquet(f"{out_dir}/path_rejects")
    return spark.read.parquet(f"{out_dir}/path_matches")


# ---------------------------------------------------------------- tokens

def token_claims_extract(spark: SparkSession, root: str) -> DataFrame:
    """Header and claims of the signed tokens sent for decoding; signatures are not checked."""
    sent = read_table(spark, root, "tool_inputs").where("tool = 'decode_jwt_unverified'").select("input_id", "value")
    return decode_tokens(sent, "value").drop("value")
