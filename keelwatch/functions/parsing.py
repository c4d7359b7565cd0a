"""Parse numbers and timestamps from string columns. Invalid input yields null, with ANSI mode on or off.

Spark's casts accept values that are invalid in position reports ("NaN", "1d", "2021-1-3"), and a failing
``try_cast`` incurs the cost of an exception. Validating with a regex before each cast addresses both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, regexp_like, when

from keelwatch.functions.clock import from_epoch_micros

_INTEGER = r"^ *+[+-]?+[0-9]++ *+\z"
_DECIMAL_NUMBER = (
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)

# Accepted timestamp formats: dd/MM/yyyy HH:mm:ss, and ISO 8601 with or without a UTC offset.
_YEAR = r"(?!0000)[0-9]{4}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_ISO_DATE = _YEAR + r"-[0-9]{2}-[0-9]{2}"
_ISO_TIME = rf"[ T]{_TIME}(?:\.[0-9]++)?+"
_DAY_FIRST = rf"^[0-9]{{2}}/[0-9]{{2}}/{_YEAR} {_TIME}\z"
_ISO_PLAIN = rf"^ *+{_ISO_DATE}(?:{_ISO_TIME})?+ *+\z"
_ISO_OFFSET = rf"^ *+{_ISO_DATE}{_ISO_TIME}(?:Z|[+-][0-9]{{2}}:[0-9]{{2}}) *+\z"


def _matches_pattern(text: str, pattern: str) -> Column:
    return regexp_like(text, lit(pattern))


def _is_safe_to_cast(text: str) -> Column:
    """Check whether the cast is as strict as the regex for this value. This fast path covers most numbers.

    Any value that only the cast accepts is padded, ends in a letter or is hexadecimal. Values with
    decimal commas also fall back to the regex, because entire files may use them.
    """
    last_char_code = f"ascii(substr({text}, -1))"
    digit_codes = ", ".join(str(ord(digit)) for digit in "0123456789")
    has_unsafe_char = " OR ".join(
        f"contains({text}, '{character}')" for character in "xX,"
    )
    return expr(
        f"{text} >= '+' AND {last_char_code} IN ({digit_codes}) AND NOT ({has_unsafe_char})"
    )


def whole_number(text: str) -> Column:
    """Parse a 64-bit integer with an optional sign, ignoring surrounding spaces."""
    return when(
        _is_safe_to_cast(text) | _matches_pattern(text, _INTEGER),
        expr(f"try_cast({text} AS BIGINT)"),
    )


def decimal_number(text: str) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent, ignoring surrounding spaces."""
    # Modulo infinity leaves a finite number unchanged and turns an overflow into NaN.
    finite_value = expr(f"nanvl(try_cast({text} AS DOUBLE) % double('inf'), NULL)")
    return when(
        _is_safe_to_cast(text) | _matches_pattern(text, _DECIMAL_NUMBER), finite_value
    )


def report_time(text: str) -> Column:
    """Parse a day-first or ISO 8601 timestamp as ``timestamp_ntz`` in UTC. Date-only values default to midnight."""
    iso_text = f"concat(substr({text}, 7, 4), '-', substr({text}, 4, 2), '-', left({text}, 2), substr({text}, 11, 9))"
    return (
        when(
            _matches_pattern(text, _DAY_FIRST),
            expr(f"try_cast({iso_text} AS TIMESTAMP_NTZ)"),
        )
        .when(
            _matches_pattern(text, _ISO_PLAIN),
            expr(f"try_cast({text} AS TIMESTAMP_NTZ)"),
        )
        .when(
            _matches_pattern(text, _ISO_OFFSET),
            from_epoch_micros(f"unix_micros(try_cast({text} AS TIMESTAMP_LTZ))"),
        )
    )
