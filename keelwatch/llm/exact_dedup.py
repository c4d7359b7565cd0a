"""Exact deduplication by most-significant-digit (MSD) radix partitioning, comparing raw bytes instead of hashes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    when,
)

from keelwatch.sources.scratch import materialize, stored_result

FIRST_DIGIT_BYTES = 128
DIGIT_GROWTH = 16
MAX_DIGIT_BYTES = 1 << 22


def mark_exact_duplicates(
    docs: DataFrame,
    carry: Sequence[str] = ("doc_id",),
    first_digit_bytes: int = FIRST_DIGIT_BYTES,
) -> DataFrame:
    """Group rows with byte-identical text and mark the row with the largest ``doc_id`` in each group as kept.

    Returns one row per input row with ``doc`` (a struct of the ``carry`` columns), ``keep_id``,
    ``group_size`` and ``kept``.

    Each level splits the unresolved groups by the next radix digit of their text. A group is resolved once
    it has a single row or its text is exhausted. Most rows are unique after the first digit, and the digit
    width grows with each level, so even long duplicates need only a few levels. Groups are only counted,
    using partial aggregation, and joined to a single summary row, so no task holds a whole group in memory.

    Null text is treated as empty, and a null ``doc_id`` sorts lowest. Duplicate rows each count
    towards ``group_size``, and exactly one row per group is ``kept`` even if ids tie.
    """
    required_columns = [
        name for name in docs.columns if name in {*carry, "doc_id", "text"}
    ]
    doc = struct(*("`" + name.replace("`", "``") + "`" for name in required_columns))
    unresolved_rows = docs.select(
        doc.alias("doc"), lit(0).alias("group"), lit(0).alias("row_no")
    )

    resolved_dfs: list[DataFrame] = []
    depth, width = 0, first_digit_bytes
    while not resolved_dfs or not unresolved_rows.isEmpty():
        split_rows = _split_groups(
            unresolved_rows, depth, width, keep_text="text" in carry
        )
        resolved_dfs.append(split_rows.filter("closed"))
        unresolved_rows = split_rows.filter("NOT closed").select(
            "doc", "group", "row_no"
        )
        depth = depth + width
        width = min(width * DIGIT_GROWTH, MAX_DIGIT_BYTES)

    output_doc = reduce(
        lambda acc, name: acc.dropFields(name),
        sorted({"doc_id", "text"} - {*carry}),
        col("doc"),
    )
    return reduce(DataFrame.union, resolved_dfs).select(
        output_doc.alias("doc"), "keep_id", "group_size", "kept"
    )


@stored_result
def _split_groups(
    rows: DataFrame, depth: int, width: int, keep_text: bool
) -> DataFrame:
    """Split each group by the ``width`` bytes of text starting at offset ``depth``.

    Group and row ids are materialized when assigned, so a task retry cannot change an id that is already in use.
    """
    text_bytes = coalesce(col("doc.text").cast("string"), lit("")).cast("binary")
    rows_with_digit = rows.withColumn("digit", substring(text_bytes, depth + 1, width))
    sort_key = struct(col("doc.doc_id").cast("bigint").alias("doc_id"), "row_no")
    candidate_groups = materialize(
        rows_with_digit.groupBy("group", "digit")
        .agg(count("*").alias("size"), F.max(sort_key).alias("keeper"))
        .filter("size > 1")
        .withColumn("subgroup", monotonically_increasing_id())
    )

    is_unique = col("size").isNull()
    # Row numbers are assigned by the first level, so only later levels can break ties on doc_id.
    is_resolved = is_unique | (lit(depth > 0) & (length("digit") < width))
    doc_without_text = col("doc").withField("text", lit(None))
    return rows_with_digit.join(
        candidate_groups.hint("merge"), ["group", "digit"], "left"
    ).select(
        when(is_resolved & lit(not keep_text), doc_without_text)
        .otherwise(col("doc"))
        .alias("doc"),
        col("subgroup").alias("group"),
        monotonically_increasing_id().alias("row_no"),
        is_resolved.alias("closed"),
        coalesce("keeper", sort_key)["doc_id"].alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (is_unique | (col("keeper.row_no") == col("row_no"))).alias("kept"),
    )
