"""Text helpers: ASCII folding, Big5 representability, percent-decoding checks,
regex matches with positions, and HTML sanitising.

Native expressions wherever Spark has the primitive. Python runs only for what the
JVM lacks (Unicode compatibility decomposition, the Big5-HKSCS codec, an HTML
tokenizer), as Arrow-batched pandas UDFs over one column, with a fast path that
skips the per-character work when a whole value is fine.
"""

from __future__ import annotations

import re
import unicodedata
from itertools import islice

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# ---------------------------------------------------------------- ASCII keys

def _ascii_fold(s: str | None) -> str | None:
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFKD", s)
    kept = "".join(c for c in decomposed if not unicodedata.combining(c))
    return kept.encode("ascii", "ignore").decode("ascii")


@F.pandas_udf(T.StringType())
def ascii_fold(s: pd.Series) -> pd.Series:
    """NFKD decomposition without combining marks, non-ASCII characters dropped."""
    return s.map(_ascii_fold, na_action="ignore")


def parse_json(text: Column | str) -> Column:
    """``text`` as a variant; null unless it is one JSON value and nothing else.

    ``try_parse_json`` ignores what follows the first value. Here the text becomes the
    first element of an array whose second is the hash of the text, so that anything
    after the value breaks the array or takes the place of the hash.
    """
    text = F.col(text) if isinstance(text, str) else text
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.get(F.transform(F.array(pair), lambda p: F.when(
        F.try_variant_get(p, "$[1]", "long") == mark, F.try_variant_get(p, "$[0]", "variant"))), 0)


def slug_key(text: Column) -> Column:
    """Lower-case ASCII key with runs of other characters turned into one hyphen."""
    folded = F.lower(ascii_fold(text))
    hyphenated = F.regexp_replace(F.regexp_replace(folded, "[^a-z0-9]+", "-"), "^-+|-+$", "")
    return F.when(hyphenated != "", hyphenated)


# ---------------------------------------------------------------- Big5

def _big5_bad(s: str | None) -> list[str] | None:
    if s is None:
        return None
    try:
        s.encode("big5hkscs")
        return []
    except UnicodeEncodeError:
        pass
    bad: list[str] = []
    seen: set[str] = set()
    for ch in s:
        if ch in seen:
            continue
        seen.add(ch)
        try:
            ch.encode("big5hkscs")
        except UnicodeEncodeError:
            bad.append(ch)
    return bad


@F.pandas_udf(T.ArrayType(T.StringType()))
def big5_unencodable(s: pd.Series) -> pd.Series:
    """Distinct characters without a Big5-HKSCS form, in order of first appearance."""
    return s.map(_big5_bad, na_action="ignore")


def _big5_decode(b: bytes | None) -> tuple[str | None, int]:
    if b is None:
        return None, 0
    text = bytes(b).decode("big5hkscs", errors="replace")
    return text, text.count("�")


@F.pandas_udf(T.StructType([T.StructField("text", T.StringType()),
                            T.StructField("replaced", T.IntegerType())]))
def big5_decode(b: pd.Series) -> pd.DataFrame:
    """Decode Big5-HKSCS bytes; undecodable bytes become U+FFFD and are counted."""
    pairs = [_big5_decode(x) for x in b]
    return pd.DataFrame({"text": [p[0] for p in pairs], "replaced": [p[1] for p in pairs]})


# ---------------------------------------------------------------- percent-decoding

REPLACEMENT = "�"


def percent_decode(raw: Column) -> tuple[Column, Column]:
    """(decoded, ok) for URL-encoded text: %XX is a byte, '+' a space, UTF-8 bytes.

    A '%' not followed by two hex digits fails. Invalid UTF-8 shows up as replacement
    characters the input did not itself contain (literally or as %EF%BF%BD).
    """
    bad_escape = raw.rlike("%(?![0-9A-Fa-f]{2})")
    decoded = F.try_url_decode(raw)
    expected = (F.regexp_count(raw, F.lit(REPLACEMENT))
                + F.regexp_count(raw, F.lit("(?i)%EF%BF%BD")))
    got = F.regexp_count(decoded, F.lit(REPLACEMENT))
    ok = F.coalesce(~bad_escape & decoded.isNotNull() & (got == expected), F.lit(False))
    return F.when(ok, decoded), ok


# ---------------------------------------------------------------- regex matches

MATCHES = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("length", T.IntegerType()),
                                    T.StructField("text", T.StringType())]))


def regex_matches(text: Column, pattern: str, cap: int | None = None) -> Column:
    """Array of (start, length, text) for all non-overlapping matches, left to right.

    Offsets count Unicode code points. One pass over each text finds all matches; with
    ``cap`` it stops after that many.
    """
    @F.pandas_udf(MATCHES)
    def find(values: pd.Series) -> pd.Series:
        matcher = re.compile(pattern)
        return values.map(lambda v: [(m.start(), m.end() - m.start(), m[0]) for m in islice(matcher.finditer(v), cap)],
                          na_action="ignore")
    return find(text)


# ---------------------------------------------------------------- HTML

ALLOWED_TAGS = {"a", "abbr", "b", "blockquote", "br", "caption", "code", "dd", "div", "dl",
                "dt", "em", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "i", "img", "li", "ol",
                "p", "pre", "q", "small", "span", "strong", "sub", "sup", "table", "tbody",
                "td", "tfoot", "th", "thead", "tr", "u", "ul"}
ALLOWED_ATTRS = {"a": {"href", "title"}, "img": {"src", "alt", "title"},
                 "td": {"colspan", "rowspan"}, "th": {"colspan", "rowspan"}}
DROP_WITH_CONTENT = {"script", "style", "iframe", "object", "noscript", "template"}
DROP_EMPTY = {"embed"}  # dropped alike, but has no content and no end tag
SAFE_SCHEMES = ("http:", "https:", "mailto:")
VOID_TAGS = {"br", "hr", "img"}


def sanitise_html(html: str | None) -> tuple[str | None, int, int, int, int]:
    """(clean html, removed tags, removed script/style blocks, removed attributes,
    removed unsafe links) for one page, using the standard-library tokenizer."""
    from html import escape
    from html.parser import HTMLParser

    if html is None:
        return None, 0, 0, 0, 0
    out: list[str] = []
    counts = {"tags": 0, "blocks": 0, "attrs": 0, "links": 0}
    skipping: list[str] = []

    class Cleaner(HTMLParser):
        def handle_starttag(self, tag, attrs):
            if skipping:
                if tag in DROP_WITH_CONTENT:
                    skipping.append(tag)
                return
            if tag in DROP_WITH_CONTENT:
                counts["blocks"] += 1
                skipping.append(tag)
                return
            if tag in DROP_EMPTY:
                counts["blocks"] += 1
                return
            if tag not in ALLOWED_TAGS:
                counts["tags"] += 1
                return
            kept = []
            for name, value in attrs:
                allowed = ALLOWED_ATTRS.get(tag, set())
                if name.startswith("on") or name not in allowed:
                    counts["attrs"] += 1
                    continue
                if name in ("href", "src"):
                    v = (value or "").strip().lower().replace("\t", "").replace("\n", "")
                    if ":" in v.split("/")[0] and not v.startswith(SAFE_SCHEMES):
                        counts["links"] += 1
                        continue
                kept.append(f' {name}="{escape(value or "", quote=True)}"')
            out.append(f"<{tag}{''.join(kept)}>")

        def handle_endtag(self, tag):
            if skipping:
                if tag == skipping[-1]:
                    skipping.pop()
                return
            if tag in ALLOWED_TAGS and tag not in VOID_TAGS:
                out.append(f"</{tag}>")

        def handle_data(self, data):
            if not skipping:
                out.append(escape(data, quote=False))

        def handle_comment(self, data):
            counts["tags"] += 1

    parser = Cleaner(convert_charrefs=True)
    parser.feed(html)
    parser.close()
    return "".join(out), counts["tags"], counts["blocks"], counts["attrs"], counts["links"]


CLEAN_SCHEMA = T.StructType([T.StructField("html", T.StringType()),
                             T.StructField("removed_tags", T.IntegerType()),
                             T.StructField("removed_blocks", T.IntegerType()),
                             T.StructField("removed_attributes", T.IntegerType()),
                             T.StructField("removed_links", T.IntegerType())])


@F.pandas_udf(CLEAN_SCHEMA)
def clean_html(s: pd.Series) -> pd.DataFrame:
    """Allow-listed HTML with scripts, styles, handlers and unsafe links removed."""
    rows = [sanitise_html(x) for x in s]
    return pd.DataFrame(rows, columns=[f.name for f in CLEAN_SCHEMA.fields])
