"""Identifier checks as native column expressions (no UDFs, whole-stage codegen).

Business numbers (8 digits, weighted checksum with a legacy seventh-digit rule),
personal identity numbers (letter + 9 digits, letter code table), passports
(9 digits) and domestic phone numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WS_TRIM = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def trim_ws(c: Column) -> Column:
    """Trim all white space at both ends (tabs and full-width blanks too)."""
    return F.regexp_replace(c, WS_TRIM, "")


def _digit(c: Column, pos: int) -> Column:
    # try_cast: the shape test guards the verdict, but Spark may evaluate both sides
    return F.substring(c, pos, 1).try_cast("int")


# ---------------------------------------------------------------- business number

TAX_WEIGHTS = [1, 2, 1, 2, 1, 2, 4, 1]


def tax_id_parts(value: Column) -> tuple[Column, Column, Column]:
    """(shape_ok, strict_valid, valid) of an eight-digit business number.

    Each weighted digit's product has its digits summed once (28 counts 10).
    ``valid`` also accepts a seventh digit 7 when total + 1 is divisible by 10.
    """
    t = trim_ws(value)
    shape = F.coalesce(t.rlike(r"^[0-9]{8}$"), F.lit(False))
    total = None
    for i, w in enumerate(TAX_WEIGHTS):
        p = _digit(t, i + 1) * w
        term = F.floor(p / 10) + p % 10
        total = term if total is None else total + term
    strict = shape & (total % 10 == 0)
    legacy = shape & (_digit(t, 7) == 7) & ((total + 1) % 10 == 0)
    return shape, F.coalesce(strict, F.lit(False)), F.coalesce(strict | legacy, F.lit(False))


# ---------------------------------------------------------------- personal id

# first letter -> two-digit area code used by the checksum
LETTER_CODES = {"A": 10, "B": 11, "C": 12, "D": 13, "E": 14, "F": 15, "G": 16, "H": 17,
                "I": 34, "J": 18, "K": 19, "L": 20, "M": 21, "N": 22, "O": 35, "P": 23,
                "Q": 24, "R": 25, "S": 26, "T": 27, "U": 28, "V": 29, "W": 32, "X": 30,
                "Y": 31, "Z": 33}
ID_WEIGHTS = [8, 7, 6, 5, 4, 3, 2, 1]


def national_id_parts(value: Column) -> tuple[Column, Column, Column]:
    """(kind, gender, valid) of a personal identity number.

    Canonical form is trimmed and upper-cased. Modern shape: letter, then 1/2
    (citizen) or 8/9 (resident), then 8 digits. Two letters and 8 digits is the
    legacy resident shape: recognised, never valid.
    """
    t = F.upper(trim_ws(value))
    modern = F.coalesce(t.rlike(r"^[A-Z][1289][0-9]{8}$"), F.lit(False))
    legacy = F.coalesce(t.rlike(r"^[A-Z]{2}[0-9]{8}$"), F.lit(False))
    second = F.substring(t, 2, 1)
    codes = F.create_map(*[x for k, v in LETTER_CODES.items() for x in (F.lit(k), F.lit(v))])
    code = F.element_at(codes, F.substring(t, 1, 1))
    total = F.floor(code / 10) + (code % 10) * 9
    for i, w in enumerate(ID_WEIGHTS):
        total = total + _digit(t, i + 2) * w
    total = total + _digit(t, 10)
    kind = (F.when(modern & second.isin("1", "2"), F.lit("citizen"))
            .when(modern & second.isin("8", "9"), F.lit("resident"))
            .when(legacy, F.lit("legacy_resident")))
    gender = (F.when(modern & second.isin("1", "8"), F.lit("male"))
              .when(modern & second.isin("2", "9"), F.lit("female")))
    valid = F.when(modern, total % 10 == 0).otherwise(F.lit(False))
    return kind, gender, valid


def passport_ok(value: Column) -> Column:
    return F.coalesce(trim_ws(value).rlike(r"^[0-9]{9}$"), F.lit(False))


def id_kind_and_validity(value: Column) -> tuple[Column, Column]:
    """Route an identifier by its trimmed shape and return (kind, valid)."""
    t = trim_ws(value)
    is_nid = (F.length(t) == 10) & t.rlike(r"^[A-Za-z]")
    is_passport = t.rlike(r"^[0-9]{9}$")
    is_tax = t.rlike(r"^[0-9]{8}$")
    _, _, nid_valid = national_id_parts(t)
    _, _, tax_valid = tax_id_parts(t)
    kind = (F.when(is_nid, F.lit("national_id")).when(is_passport, F.lit("passport"))
            .when(is_tax, F.lit("business_number")).otherwise(F.lit("unknown")))
    valid = (F.when(is_nid, nid_valid).when(is_passport, F.lit(True))
             .when(is_tax, tax_valid).otherwise(F.lit(False)))
    return kind, valid


# ---------------------------------------------------------------- phone

PHONE_PATTERN = r"^(\+886|0)(9[0-9]{8}|[2-8][0-9]{7,8}|(37|49|82|83|89|26|92)[0-9]{5,7})$"


def phone_compact(value: Column) -> Column:
    return F.regexp_replace(value, r"[\s\-()]", "")


def phone_valid(value: Column) -> Column:
    return F.coalesce(phone_compact(value).rlike(PHONE_PATTERN), F.lit(False))
