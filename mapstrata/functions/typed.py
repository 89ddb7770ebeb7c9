"""Strict casts for manually entered text. Surrounding spaces are ignored; any other malformed input returns null.

Spark's built-in casts are too lenient for such sources: they accept `nan`, `12d` and `2021-1`.
"""

from collections.abc import Callable
from datetime import datetime

from mapstrata.functions.sql import literal
from mapstrata.functions.text import matches

_INTEGER = r"[+-]?\d++"
_NUMBER = _INTEGER + r"(?:\.\d++)?(?:[eE][+-]?\d++)?"
_YEAR = r"(?!0000)\d{4}"
_DATE = _YEAR + r"-\d\d-\d\d"
_CLOCK = r"\d\d:\d\d:\d\d"


def _cast_if_matches(text: str, pattern: str, sql_type: str) -> str:
    return f"IF({matches(text, f' *+{pattern} *+')}, try_cast(trim({text}) AS {sql_type}), NULL)"


def is_finite(number: str) -> str:
    """Check that a double is neither NaN nor infinite; null for null input. Spark orders NaN above infinity."""
    return f"(abs({number}) < double('inf'))"


def finite_or_null(number: str) -> str:
    """Return the double, or null if it is NaN or infinite."""
    return f"IF({is_finite(number)}, {number}, NULL)"


def non_negative_or_null(number: str) -> str:
    """Return the number, or null if it is non-finite or negative. Negative codes mark errors and withheld values."""
    return f"IF({number} >= 0 AND {is_finite(number)}, {number}, NULL)"


def typed_integer(text: str, sql_type: str = "BIGINT") -> str:
    """Parse an optionally signed integer, returning null on overflow."""
    return _cast_if_matches(text, _INTEGER, sql_type)


def typed_unsigned(text: str) -> str:
    """Parse an integer from 0 to 2^64 - 1 as a decimal, because Spark has no unsigned type."""
    value = typed_integer(text, "DECIMAL(20,0)")
    return f"IF({value} BETWEEN 0 AND {2**64 - 1}, {value}, NULL)"


def typed_number(text: str) -> str:
    """Parse a number with an optional fraction and exponent as a finite double."""
    return finite_or_null(_cast_if_matches(text, _NUMBER, "DOUBLE"))


def typed_decimal(text: str) -> str:
    """Parse a number with magnitude below 10^12, rounding half up to eight decimal places."""
    # Check the magnitude as a double first, since an extreme exponent would stall the decimal cast.
    magnitude = f"abs(try_cast({text} AS DOUBLE))"
    return (
        f"CASE WHEN NOT {matches(text, f' *+{_NUMBER} *+')} OR {magnitude} > 1E12 THEN NULL "
        f"ELSE try_cast(IF({magnitude} < 1E-9, '0', trim({text})) AS DECIMAL(20,8)) END"
    )


def typed_date(text: str) -> str:
    """Parse a `yyyy-MM-dd` date. A bare year is parsed as January 1 of that year."""
    return _cast_if_matches(text, _YEAR + r"(?:-\d\d-\d\d)?", "DATE")


def typed_local_time(text: str) -> str:
    """Parse a timestamp without time zone, such as `2021-10-29T08:05:00`."""
    return _cast_if_matches(text, f"{_DATE}T{_CLOCK}", "TIMESTAMP_NTZ")


def typed_utc_time(text: str) -> str:
    """Parse a UTC timestamp, such as `2021-10-29T08:05:00.000Z`."""
    return _cast_if_matches(text, rf"{_DATE}T{_CLOCK}\.\d{{3}}Z", "TIMESTAMP_LTZ")


def typed_offset_time(text: str) -> str:
    """Parse a timestamp with a whole-hour UTC offset, such as `2021-10-29 10:05:00.000+02`."""
    return _cast_if_matches(
        text, rf"{_DATE} {_CLOCK}\.\d{{3}}[+-]\d\d", "TIMESTAMP_LTZ"
    )


def _cast_compact(text: str, pattern: str, replacement: str, sql_type: str) -> str:
    iso = f"regexp_replace(trim({text}), {literal(pattern)}, {literal(replacement)})"
    return (
        f"IF({matches(text, f' *+{pattern} *+')}, try_cast({iso} AS {sql_type}), NULL)"
    )


def typed_compact_date(text: str) -> str:
    """Parse a `yyyyMMdd` date."""
    return _cast_compact(text, f"({_YEAR})" + r"(\d\d)" * 2, "$1-$2-$3", "DATE")


def typed_compact_time(text: str) -> str:
    """Parse a `yyyyMMddHHmmss` timestamp without time zone."""
    return _cast_compact(
        text, f"({_YEAR})" + r"(\d\d)" * 5, "$1-$2-$3T$4:$5:$6", "TIMESTAMP_NTZ"
    )


def timestamp_ntz_literal(timestamp: datetime) -> str:
    """Format a datetime as a `TIMESTAMP_NTZ` literal."""
    return f"TIMESTAMP_NTZ '{timestamp:%Y-%m-%d %H:%M:%S}'"


def is_valid_at(start: str, end: str, as_of: datetime) -> str:
    """Check that `as_of` is in `[start, end)`, given as `yyyyMMddHHmmss` text. A null or invalid end is unbounded."""
    as_of_literal = timestamp_ntz_literal(as_of)
    started = f"{typed_compact_time(start)} <= {as_of_literal}"
    not_ended = f"{typed_compact_time(end)} > {as_of_literal}"
    return f"(coalesce({started}, false) AND coalesce({not_ended}, true))"


def clock_minutes(clock: str) -> str:
    """Convert an `HHmm` integer, up to 2400, to minutes after midnight. Invalid times return null."""
    return f"IF({clock} BETWEEN 0 AND 2400 AND {clock} % 100 < 60, int({clock} DIV 100 * 60 + {clock} % 100), NULL)"


def utc_period(timestamp: str, seconds: int) -> str:
    """Return the number of whole periods of `seconds` since the Unix epoch, regardless of the session time zone."""
    return f"floor(unix_seconds({timestamp}) / {seconds})"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({utc_period(timestamp, 86400)}))"


def utc_hour(timestamp: str) -> str:
    """Return the UTC hour of day of a timestamp."""
    return f"int(pmod({utc_period(timestamp, 3600)}, 24))"


# Parsers for the field types declared in layer descriptions. Other types remain strings.
DECLARED_TYPES: dict[str, Callable[[str], str]] = {
    "xsd:integer": typed_integer,
    "xsd:long": typed_integer,
    "xsd:unsignedLong": typed_unsigned,
    "xsd:decimal": typed_decimal,
    "xsd:date": typed_date,
    "xsd:dateTime": typed_offset_time,
    "rdfs:integer": typed_integer,
    "rdfs:date": typed_utc_time,
}


def cast_to_declared_type(text: str, declared_type: str | None) -> str:
    """Cast text to the type declared in its layer description."""
    return (
        DECLARED_TYPES[declared_type](text) if declared_type in DECLARED_TYPES else text
    )
