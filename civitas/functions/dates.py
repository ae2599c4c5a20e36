"""Calendar and time-zone normalisation as native column expressions.

Republic-era (ROC) dates: Gregorian year = ROC year + 1911. Dates are built with
``try_to_date`` on a canonical ``yyyy-MM-dd`` text, which rejects impossible days
(February 30) instead of rolling them over.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civitas.functions.ids import trim_ws

ROC_OFFSET = 1911


def make_date_or_null(y: Column, m: Column, d: Column) -> Column:
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    ok = (y >= 1) & (y <= 9999)
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def roc_trade_date(raw: Column) -> tuple[Column, Column]:
    """(date, reason) for trade dates: ``YYYMMDD`` or ``Y/M/D`` (1-3 digit year).

    reason is null when accepted, ``invalid_date`` for a well-formed but impossible
    date (or ROC year < 1), ``bad_format`` for anything else, empty or null.
    """
    t = trim_ws(raw)
    seven = t.rlike(r"^[0-9]{7}$")
    slash = t.rlike(r"^[0-9]{1,3}/[0-9]{1,2}/[0-9]{1,2}$")
    y = F.when(seven, F.substring(t, 1, 3)).when(
        slash, F.regexp_extract(t, r"^([0-9]+)/", 1)).try_cast("int")
    m = F.when(seven, F.substring(t, 4, 2)).when(
        slash, F.regexp_extract(t, r"^[0-9]+/([0-9]+)/", 1)).try_cast("int")
    d = F.when(seven, F.substring(t, 6, 2)).when(
        slash, F.regexp_extract(t, r"/([0-9]+)$", 1)).try_cast("int")
    formed = F.coalesce(seven | slash, F.lit(False))
    date = F.when(formed & (y >= 1), make_date_or_null(y + ROC_OFFSET, m, d))
    reason = (F.when(~formed, F.lit("bad_format"))
              .when(date.isNull(), F.lit("invalid_date")))
    return date, reason


def roc_register_date(raw: Column) -> Column:
    """Founding dates of the company register: ``YYY/MM/DD``, ``YYYMMDD`` or ``Y年M月D日``.

    Null when absent, malformed or not a calendar date.
    """
    t = trim_ws(raw)
    slash = r"^([0-9]{3})/([0-9]{2})/([0-9]{2})$"
    seven = r"^([0-9]{3})([0-9]{2})([0-9]{2})$"
    han = r"^([0-9]{1,3})年([0-9]{1,2})月([0-9]{1,2})日$"

    def part(i: int) -> Column:
        return (F.when(t.rlike(slash), F.regexp_extract(t, slash, i))
                .when(t.rlike(seven), F.regexp_extract(t, seven, i))
                .when(t.rlike(han), F.regexp_extract(t, han, i))).try_cast("int")

    y, m, d = part(1), part(2), part(3)
    return F.when(y >= 1, make_date_or_null(y + ROC_OFFSET, m, d))


# ---------------------------------------------------------------- time zones

LOCAL_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
OFFSET_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def to_utc_instant(raw: Column, source_zone: str) -> tuple[Column, Column]:
    """(instant, reason) for ``YYYY-MM-DD[T ]HH:MM:SS[.f][Z|+HH:MM]`` text.

    With an offset the instant is exact. Without one the text is a local time in
    ``source_zone``: a local time skipped by a daylight-saving gap is rejected
    (detected by converting back), an ambiguous one takes the earlier instant.
    reason: ``missing`` for null/empty, ``bad_format`` otherwise, null when accepted.
    The session time zone must be UTC (as :func:`civitas.session.build_session` sets).
    """
    t = trim_ws(raw)
    with_offset = t.rlike(LOCAL_PATTERN + OFFSET_PATTERN)
    naive = t.rlike(LOCAL_PATTERN + "$")
    offset_ts = F.when(with_offset, t.try_cast("timestamp"))
    local = F.when(naive, t.try_cast("timestamp_ntz"))
    utc_ntz = F.convert_timezone(F.lit(source_zone), F.lit("UTC"), local)
    back = F.convert_timezone(F.lit("UTC"), F.lit(source_zone), utc_ntz)
    local_ts = F.when(back == local, utc_ntz.cast("timestamp"))
    instant = F.coalesce(offset_ts, local_ts)
    reason = (F.when(t.isNull() | (t == ""), F.lit("missing"))
              .when(instant.isNull(), F.lit("bad_format")))
    return instant, reason
