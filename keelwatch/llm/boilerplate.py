"""Line-level deduplication by per-host frequency, using only built-in DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    md5,
    posexplode,
    size,
    split,
    transform,
    unhex,
    when,
)

from keelwatch.llm.corpus import row_key, text_or_empty
from keelwatch.sources.scratch import materialize, stored_result

BOILERPLATE_RATIO = 0.01
MIN_PAGES = 3


def strip_boilerplate(
    docs: DataFrame,
    host: Column | str,
    max_ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove lines that appear on more than ``max_ratio`` of the pages from the same ``host``.

    On a small site every line exceeds the ratio, so a line must also appear on at least ``min_pages`` pages.
    For pages with a URL, ``host`` can be ``try_parse_url(url, lit("HOST"))``. Returns ``doc_id``, ``host``,
    ``n_lines``, ``n_removed`` and the remaining ``text`` for each input row.

    Lines are split on line feeds and trimmed before comparison. They are shuffled as hashes and
    partitioned by both host and line, so a large host does not cause skew.

    A line is counted once per page, but all of its occurrences are removed. Blank lines are preserved.
    Null or empty text has no lines and is returned as empty, but still counts as a page. So do duplicate
    rows and rows with a null ``doc_id``. Rows with a null host belong to no site and keep all their lines.
    """
    pages = docs.select(
        row_key(),
        (col(host) if isinstance(host, str) else host).alias("host"),
        text_or_empty(),
    )
    pages_with_host = pages.filter(col("host").isNotNull())
    lines_to_remove = (
        pages_with_host.select(
            "row_key", "host", posexplode(_split_lines()).alias("line_no", "line")
        )
        .withColumn("line", _hash_line(_trim_line(col("line"))))
        .join(
            _find_boilerplate_lines(pages_with_host, max_ratio, min_pages).hint(
                "merge"
            ),
            ["host", "line"],
            "left_semi",
        )
        .groupBy("row_key", "host")
        .agg(collect_set("line_no").alias("removed"))
    )
    retained_line_nos = array_except(
        transform("lines", lambda _, line_no: line_no), "removed"
    )
    return (
        pages.join(lines_to_remove.hint("merge"), ["row_key", "host"], "left")
        .select(
            "row_key.doc_id",
            "host",
            _split_lines().alias("lines"),
            coalesce("removed", array()).alias("removed"),
        )
        .select(
            "doc_id",
            "host",
            size("lines").cast("bigint").alias("n_lines"),
            size("removed").cast("bigint").alias("n_removed"),
            array_join(
                transform(retained_line_nos, lambda line_no: col("lines")[line_no]),
                "\n",
            ).alias("text"),
        )
    )


@stored_result
def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the ``host`` and ``line`` hash of each line that is frequent enough on its host to be boilerplate."""
    host_page_counts = materialize(
        pages.groupBy("host").agg(count("*").alias("host_pages"))
    )
    return (
        pages.select(
            "host",
            explode(array_distinct(transform(_split_lines(), _trim_line))).alias(
                "line"
            ),
        )
        .filter(col("line") != "")
        .groupBy("host", _hash_line(col("line")).alias("line"))
        .agg(count("*").alias("line_pages"))
        .filter(col("line_pages") >= min_pages)
        .join(host_page_counts, "host")
        .filter(col("line_pages") / col("host_pages") > max_ratio)
        .select("host", "line")
    )


def _split_lines() -> Column:
    return when(col("text") != "", split("text", "\n")).otherwise(array())


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r"))


def _hash_line(line: Column) -> Column:
    return unhex(md5(line))
