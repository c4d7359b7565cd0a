"""Split CSV lines whose schema is only known at run time. Malformed lines never raise an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    lit,
    regexp_replace,
    replace,
    split,
    when,
)

_QUOTED_FIELD = r'"((?:[^"]++|"")*+)",'
_FALLBACK_FIELD = r'((?:[^,"]++|"[^"]*+"|")*+),'


def split_fields(line: str, limit: int = -1) -> Column:
    """Split a line into an array of fields on commas outside double quotes, stripping enclosing quotes.

    If ``limit`` caps the number of fields, the last element contains the rest of the line.
    """
    # A line cannot contain a newline, so it is a safe field terminator for lines with quotes.
    delimited = regexp_replace(
        concat(line, lit(",")), f"{_QUOTED_FIELD}|{_FALLBACK_FIELD}", "$1$2\n"
    )
    unquoted = split(replace(delimited, lit('""'), lit('"')), "\n", limit)
    return when(contains(line, lit('"')), unquoted).otherwise(split(line, ",", limit))
