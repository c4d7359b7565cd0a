"""Normalize and filter vessel names and types, which arrive padded, inconsistently cased and often missing."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    coalesce,
    contains,
    lit,
    nullif,
    upper,
    when,
)

from keelwatch.config import SERVICE_KEYWORDS, NameRule
from keelwatch.functions import ColumnLike, to_column

UNKNOWN_NAME = "Unknown"
UNDEFINED_TYPE = "Undefined"


def has_keyword(
    name: ColumnLike,
    keywords: Sequence[str] = SERVICE_KEYWORDS,
    whole_words: bool = False,
) -> Column:
    """Check whether the name contains any of the keywords, ignoring case. Returns null for a null name.

    With ``whole_words``, a keyword matches only if it is not directly preceded or followed by a letter.
    """
    name, keywords = upper(to_column(name)), [keyword.upper() for keyword in keywords]
    if not keywords:
        return when(name.isNotNull(), False)
    has_substring = reduce(or_, (contains(name, lit(keyword)) for keyword in keywords))
    if not whole_words:
        return has_substring
    return has_substring & name.rlike(
        rf"(?<!\p{{L}})(?:{'|'.join(map(re.escape, keywords))})(?!\p{{L}})"
    )


def find_keywords(
    name: ColumnLike, keywords: Sequence[str] = SERVICE_KEYWORDS
) -> Column:
    """Return an array of the keywords found in the name, in the order of ``keywords``."""
    matches = [when(has_keyword(name, [keyword]), keyword) for keyword in keywords]
    return array_compact(array(*matches).cast("array<string>"))


def passes_name_rule(name: ColumnLike, rule: NameRule) -> Column:
    """Check whether a ping with this name is included in a search. Never returns null."""
    return coalesce(
        ~has_keyword(name, rule.keywords, rule.whole_words), lit(rule.keep_unnamed)
    )


def null_if_empty(text: ColumnLike) -> Column:
    """Replace an empty string with null."""
    return nullif(to_column(text), lit(""))


def default_if_empty(text: ColumnLike, fallback: Column | str = UNKNOWN_NAME) -> Column:
    """Replace a null or empty string with ``fallback``."""
    return coalesce(null_if_empty(text), lit(fallback))


def clean_name(name: ColumnLike) -> Column:
    """Uppercase the name and trim space and ``@`` padding. Returns null if the result is empty."""
    return null_if_empty(upper(btrim(to_column(name), lit(" @"))))
