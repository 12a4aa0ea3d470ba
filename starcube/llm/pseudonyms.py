"""Keyed pseudonyms for personal data that keep its format.

Numbers and dates are permuted by a Feistel network within their own format,
so a value has the same pseudonym in every document, and no two values share
one. Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![\p{L}\p{N}])",
    "address": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "date": r"(?<![\d/.-])(?:(?:19|20)\d\d-[01]?\d-[0-3]?\d|[0-3]?\d(?<mark>[/.])[0-3]?\d\k<mark>(?:19|20)\d\d)(?![/.-]?\d)",
    "number": r"(?<![\d+])(?:\d{13,19}|\d{4}(?<gap>[ -])(?:\d{4}\k<gap>\d{4}\k<gap>\d{4}|\d{6}\k<gap>\d{5})|\d{3}-\d\d-\d{4})(?!\d)",
    # Ten digits as 3-3-4, or a country code or leading zero and groups of any size.
    "phone": r"(?<![\d])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
             r"|(?:\+|(?<![\d.,/-])00(?=\d{1,3}[ .-]))\d(?:[ ./()-]{0,2}\d){7,14}(?!\d)"
             r"|(?<![\d.,/+-])\(?0(?:[ ./()-]{0,2}\d){8,11}(?!\d)",
}
_ANY = "|".join(PATTERNS.values())
_ROUNDS = 8
# Days from 1900-01-01 that dates are permuted among, as a product of two sizes.
_YEARS, _DAYS = 200, 365
# Days of a year after the 12th of their month.
_LATE_DAYS = 221


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(key), *parts), 256)


def _permuted(key: str, left: Column, right: Column, left_size: Column, right_size: Column) -> Column:
    """Feistel network over pairs below two sizes; returns fields ``a`` and ``b``."""

    def swap(state: Column, turn: Column) -> Column:
        mask = F.conv(F.substring(_digest(key, turn, state["a_size"], state["b_size"], state["b"]), 1, 15), 16, 10).cast("long")
        return F.struct(state["b"].alias("a"), F.pmod(state["a"] + mask, state["a_size"]).alias("b"),
                        state["b_size"].alias("a_size"), state["a_size"].alias("b_size"))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"),
                     left_size.cast("long").alias("a_size"), right_size.cast("long").alias("b_size"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, swap)


def _let(value: Column, use) -> Column:
    """Use a value several times but compute it once."""
    return F.transform(F.array(value), use)[0]


def _digits(key: str, digits: Column) -> Column:
    """A permuted string of as many digits."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    ten = lambda n: F.rpad(F.lit("1"), n + 1, F.lit("0"))
    state = _permuted(key, F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), ten(half), ten(rest))
    return _let(state, lambda s: F.concat(F.lpad(s["a"].cast("string"), half, F.lit("0")),
                                          F.lpad(s["b"].cast("string"), rest, F.lit("0"))))


def _checksum(digits: Column) -> Column:
    """Luhn sum modulo 10, the last digit weighing one."""
    def weigh(char: Column, i: Column) -> Column:
        doubled = char.cast("int") * (1 + i % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weigh), F.lit(0), lambda a, b: a + b) % 10


def _number(key: str, digits: Column) -> Column:
    """Permute all digits but the last, which keeps the number's checksum."""
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    return _let(F.concat(_digits(key, body), F.lit("0")), lambda new: F.concat(
        F.substring(new, F.lit(1), F.length(new) - 1),
        F.pmod(_checksum(digits) - _checksum(new), F.lit(10)).cast("string")))


def _refill(shape: Column, digits: Column) -> Column:
    """The digits put in place of those in ``shape``; other characters stay."""
    def place(char: Column, i: Column) -> Column:
        at = F.length(F.regexp_replace(F.substring(shape, F.lit(1), i + 1), r"\D", ""))
        return F.when(char.rlike(r"\d"), F.substring(digits, at, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.split(shape, ""), place), "")


def _date(key: str, text: Column) -> Column:
    """Another date in the same notation; an impossible date stays."""
    start = F.lit("1900-01-01").cast("date")

    def moved(pattern: str) -> Column:
        day = F.datediff(F.try_to_date(text, pattern), start)
        state = _permuted(key, F.floor(day / _DAYS), day % _DAYS, F.lit(_YEARS), F.lit(_DAYS))
        new = _let(state, lambda s: (s["a"] * _DAYS + s["b"]).cast("int"))
        return F.when(day < _YEARS * _DAYS, written(F.date_add(start, new), pattern))

    def written(day: Column, pattern: str) -> Column:
        padded = F.date_format(day, pattern.replace("d", "dd").replace("M", "MM"))
        return F.when(F.length(text) == 10, padded).otherwise(F.regexp_replace(padded, r"(^|[/.-])0", "$1"))

    def month_first(pattern: str) -> Column:
        """Days after the 12th change places among themselves, so none reads as day first."""
        day = F.try_to_date(text, pattern)
        before = lambda month: F.datediff(F.add_months(start, month), start) - 12 * month
        number = F.datediff(day, start) - 12 * ((F.year(day) - 1900) * 12 + F.month(day))
        state = _permuted(key, F.floor(number / _LATE_DAYS), number % _LATE_DAYS, F.lit(_YEARS), F.lit(_LATE_DAYS))

        def date(new: Column) -> Column:
            near = F.floor(new * 12 / _LATE_DAYS).cast("int")
            month = F.array_max(F.filter(F.sequence(F.greatest(near - 5, F.lit(0)), near + 2), lambda m: before(m) <= new))
            return _let(month, lambda m: F.date_add(F.add_months(start, m), (new - before(m) + 12).cast("int")))

        new = _let(_let(state, lambda s: (s["a"] * _LATE_DAYS + s["b"]).cast("int")), date)
        return F.when((F.dayofmonth(day) > 12) & (number < _YEARS * _LATE_DAYS), written(new, pattern))

    return F.coalesce(F.when(text.contains("-"), moved("yyyy-M-d"))
                      .when(text.contains("/"), F.coalesce(moved("d/M/yyyy"), month_first("M/d/yyyy")))
                      .otherwise(F.coalesce(moved("d.M.yyyy"), month_first("M.d.yyyy"))), text)


def _address(key: str, text: Column) -> Column:
    part = F.transform(F.split(text, r"\."), lambda x: x.cast("int"))
    state = _let(part, lambda p: _permuted(key, p[0] * 256 + p[1], p[2] * 256 + p[3], F.lit(65536), F.lit(65536)))
    return _let(state, lambda s: F.concat_ws(".", *(x.cast("long").cast("string") for x in (
        F.floor(s["a"] / 256), s["a"] % 256, F.floor(s["b"] / 256), s["b"] % 256))))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match of ``PATTERNS``."""
    is_a = lambda kind: found.rlike(f"^(?:{PATTERNS[kind]})$")
    country = F.regexp_extract(found, r"^\+\d{1,3}(?=\D)", 0)
    local = F.substring(found, F.length(country) + 1, F.length(found))
    only_digits = lambda text: F.regexp_replace(text, r"\D", "")
    secret = F.substring(F.concat(_digest(key, F.lit("a"), found), _digest(key, F.lit("b"), found)), F.lit(1), F.length(found))
    return (F.when(found.contains("@"), F.concat(F.lit("user-"), F.substring(_digest(key, F.lower(found)), 1, 12), F.lit("@mail.invalid")))
            .when(is_a("secret") & ~found.rlike(r"^\d{1,19}$"), F.when(found == F.upper(found), F.upper(secret)).otherwise(secret))
            .when(is_a("address"), _address(key, found))
            .when(is_a("date"), _date(key, found))
            .when(is_a("number"), _refill(found, _number(key, only_digits(found))))
            .otherwise(F.concat(country, _refill(local, _digits(key, only_digits(local))))))


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text`` by keyed pseudonyms.

    Covers mail addresses, hexadecimal secrets, IPv4 addresses, dates from
    1900 to 2099, phone numbers, and card and other identity numbers. Numbers
    keep their checksum state, so a valid card number stays valid. All else in
    the text stays as it is. Returns all columns and ``n_pseudonyms``, the
    number of replaced values.

    * Null texts stay null and count 0; empty texts stay empty.
    * An input column ``n_pseudonyms`` is replaced.
    """
    text = F.col("text")
    found = F.regexp_extract_all(text, F.lit(_ANY), F.lit(0))
    new = F.transform(found, lambda m: pseudonym(m, key))
    rest = F.split(text, _ANY, -1)
    woven = F.array_join(F.flatten(F.zip_with(rest, new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    has = text.rlike(r"[0-9@]|[a-fA-F]{32}")
    return documents.withColumns({"text": F.when(has, woven).otherwise(text),
                                  "n_pseudonyms": F.when(has, F.size(found)).otherwise(0).cast("long")})
