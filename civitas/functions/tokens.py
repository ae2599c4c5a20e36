"""Compact signed tokens (header.claims.signature): decode without verification.

Only for log analysis: the signature is never checked, so decoded claims say what a
caller presented, not what is true. Base64url segments are padded, mapped to the
standard alphabet and decoded with native ``try_to_binary``; the JSON is parsed as
Variant once per row, in its own projection, and every field is read from that, so
malformed tokens yield a reason instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.functions.text import parse_json

TOKEN_SHAPE = r"^[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*$"
FIELDS = ["header", "claims", "alg", "typ", "sub", "issued_at", "expires_at", "reason"]


def _b64url_json(segment: Column) -> Column:
    std = F.translate(segment, "-_", "+/")
    padded = F.rpad(std, (F.ceil(F.length(std) / 4) * 4).cast("int"), "=")
    text = F.try_validate_utf8(F.try_to_binary(padded, F.lit("base64")).cast("string"))
    return parse_json(text)


def decode_tokens(df: DataFrame, column: str) -> DataFrame:
    """Add header, claims (JSON text), alg, typ, sub, issued_at, expires_at and reason."""
    token = F.col(column)
    shaped = F.coalesce(token.rlike(TOKEN_SHAPE), F.lit(False))
    parts = F.split(token, r"\.", -1)
    parsed = (df.withColumn("_tk_ok", shaped)
              .withColumn("_tk_h", F.when(F.col("_tk_ok"), _b64url_json(F.element_at(parts, 1))))
              .withColumn("_tk_c", F.when(F.col("_tk_ok"), _b64url_json(F.element_at(parts, 2)))))
    h, c = F.col("_tk_h"), F.col("_tk_c")
    reason = (F.when(token.isNull(), F.lit("missing"))
              .when(~F.col("_tk_ok"), F.lit("bad_shape"))
              .when(h.isNull(), F.lit("bad_header"))
              .when(c.isNull(), F.lit("bad_claims")))
    return (parsed.withColumn("header", F.to_json(h)).withColumn("claims", F.to_json(c))
            .withColumn("alg", F.try_variant_get(h, "$.alg", "string"))
            .withColumn("typ", F.try_variant_get(h, "$.typ", "string"))
            .withColumn("sub", F.try_variant_get(c, "$.sub", "string"))
            .withColumn("issued_at", F.timestamp_seconds(F.try_variant_get(c, "$.iat", "bigint")))
            .withColumn("expires_at", F.timestamp_seconds(F.try_variant_get(c, "$.exp", "bigint")))
            .withColumn("reason", reason)
            .drop("_tk_ok", "_tk_h", "_tk_c"))
