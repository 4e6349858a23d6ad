"""Parse metric values from strings and compare them for audits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from waitlake.schemas import WAIT_COLUMNS

RELATIVE_TOLERANCE = 1e-5

_INFINITY = float("inf")
# String representations of missing values.
_NULL_TEXT_PATTERN = r"\A(?:(?i:nan)|<NA>)\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DECIMAL_PARTS_PATTERN = r"\A[+-]?([0-9]*+)\.?([0-9]*+)[eE]?(.*)"
_PLAIN_INTEGER_PATTERN = r"\A[+-]?[0-9]++(?:\.0*+)?\z"
_INFINITY_PATTERN = r"\A(?i:[+-]?inf(?:inity)?)\z"


def nan_to_null(number: Column) -> Column:
    return F.when(~F.isnan(number), number)


def finite_or_null(number: Column) -> Column:
    return F.when(F.abs(number) < _INFINITY, number)


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def is_null_text(text: Column) -> Column:
    return text.isNull() | text.rlike(_NULL_TEXT_PATTERN)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as DOUBLE, or return null for any other input."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer (``16``, ``16.0``, ``1.6e1``) as BIGINT, or return null for any other input."""
    rounded = text.try_cast("decimal(38, 0)")
    int_part, frac_part, exponent = (
        F.regexp_extract(text, _DECIMAL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    n_digits = F.length(F.rtrim(F.concat(int_part, frac_part), F.lit("0")))
    decimal_position = F.length(int_part) + F.coalesce(
        exponent.try_cast("double"), F.lit(0)
    )
    is_integer = (n_digits == 0) | (n_digits <= decimal_position)
    return F.when(
        text.rlike(_PLAIN_INTEGER_PATTERN),
        F.substring_index(text, ".", 1).try_cast("bigint"),
    ).when(
        F.abs(parse_number(text)) < 1e19, F.when(is_integer, rounded.try_cast("bigint"))
    )


def parse_metric(metric: str, text: Column) -> Column:
    """Parse ``text`` as the data type of ``metric``, or return null if it is missing or invalid."""
    return parse_integer(text) if metric in WAIT_COLUMNS else parse_number(text)


def is_bad_value(metric: str, text: Column) -> Column:
    """Check whether ``text`` is neither a valid ``metric`` value nor a missing value."""
    return parse_metric(metric, text).isNull() & ~is_null_text(text)


def comparable_number(text: Column) -> Column:
    """Parse ``text`` as DOUBLE for ``numbers_match``. Unparseable values become NaN, which never matches."""
    is_number = text.rlike(_DECIMAL_PATTERN) | text.rlike(_INFINITY_PATTERN)
    return F.when(is_number, text.try_cast("double")).when(
        ~is_null_text(text), float("nan")
    )


def numbers_match(left: Column, right: Column) -> Column:
    """Check whether two numbers are both null or differ by at most the tolerance times the larger magnitude.

    There is no absolute tolerance, so zero matches only zero. An infinity matches only itself. Never returns null.
    """
    left = left.cast("double")
    right = right.cast("double")
    abs_diff = F.abs(left - right)
    is_close = (abs_diff < _INFINITY) & (
        abs_diff <= RELATIVE_TOLERANCE * F.greatest(F.abs(left), F.abs(right))
    )
    return F.when(left.eqNullSafe(right), ~F.isnan(left)).otherwise(
        F.coalesce(is_close, F.lit(False))
    )


def texts_match(left: Column, right: Column) -> Column:
    """Check whether two strings are equal, both represent null, or parse to matching numbers. Never returns null."""
    return left.eqNullSafe(right) | numbers_match(
        comparable_number(left), comparable_number(right)
    )
