"""Column expressions shared by the operators. All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricebands.config import PLATFORMS
from pricebands.schemas import MONEY

# A UUID as text: the hyphenated 8-4-4-4-12 form or 32 bare hex digits.
UUID_PATTERN = (r"^([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}"
                r"-[0-9a-fA-F]{12}|[0-9a-fA-F]{32})\z")

# A version sent as text: ASCII digits with an optional minus.
VERSION_TEXT_PATTERN = r"^-?[0-9]+\z"

# A price amount sent as text: a decimal number, optionally with an exponent.
AMOUNT_TEXT_PATTERN = r"^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"


def is_uuid_text(col: Column) -> Column:
    return col.rlike(UUID_PATTERN)


def canonical_uuid(col: Column) -> Column:
    """Lower-case hyphenated form of a UUID string (NULL when it is not one).

    The hyphenated form only needs lower-casing; 32 bare hex digits get their
    hyphens from one regular-expression replacement.
    """
    lowered = F.lower(col)
    bare = F.regexp_replace(lowered, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    return F.when(is_uuid_text(col),
                  F.when(F.length(col) == 36, lowered).otherwise(bare))


def to_cents(amount_text: Column) -> Column:
    """Round a numeric string half up to cents; NULL if not below 10^10.

    The text is read as a wide decimal first so that rounding is exact, then
    narrowed to DECIMAL(12,2), which holds exactly the amounts below 10^10.
    """
    return F.round(amount_text.try_cast("decimal(38,24)"), 2).try_cast(MONEY)


def money_from_double(col: Column) -> Column:
    """An event price (a double, perhaps not rounded) rounded half up to cents."""
    return F.round(col.cast("decimal(38,10)"), 2).try_cast(MONEY)


def platform_of(country: Column) -> Column:
    """Sales platform of a country code (case-sensitive), NULL if unknown."""
    pairs = []
    for code, platform in PLATFORMS.items():
        pairs += [F.lit(code), F.lit(platform)]
    return F.try_element_at(F.create_map(*pairs), country)


def same(a: Column, b: Column) -> Column:
    """Null-safe equality: NULL equals only NULL."""
    return a.eqNullSafe(b)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once.

    Column expressions are trees, so a sub-expression used n times is
    computed n times; inside a fold step that repeats at every event and
    grows with each nesting. Binding the value to a lambda variable (a
    one-element ``transform``) makes every later use a plain read.
    """
    return F.get(F.transform(F.array(value), body), 0)
