"""Exact top-N rows, ranks and medians without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, floor, lit, posexplode, when


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int = 1
) -> DataFrame:
    """Return the first ``count`` rows per key in the given order.

    Spark also applies the limit before the shuffle, so most rows of a skewed key are never shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number)
        .filter(f"_place <= {count}")
        .drop("_place")
    )


def with_cumulative_weight(
    rows: DataFrame,
    keys: Sequence[str],
    band: Column,
    order: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Add ``weight_before``, the cumulative weight of preceding rows, and ``weight_total``, both per key.

    Rows are sorted by ``band``, a low-cardinality range bucket, and then by ``order``, which must break
    all ties. Bands are summed independently and only their totals are combined. ``rows`` is read twice.
    """

    def sum_preceding(
        value: Column, partition_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value).over(window), lit(0))

    banded = rows.withColumn("_band", band)
    band_totals = (
        banded.groupBy(*keys, "_band")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *keys,
            "_band",
            sum_preceding(col("_weight"), keys, ["_band"]).alias("weight_before"),
            F.sum("_weight").over(Window.partitionBy(*keys)).alias("weight_total"),
        )
    )
    in_band_sum = sum_preceding(weight, [*keys, "_band"], order)
    ranked = banded.join(band_totals, [*keys, "_band"]).withColumn(
        "weight_before", col("weight_before") + in_band_sum
    )
    return ranked.drop("_band")


def lower_medians(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], band_width: float
) -> DataFrame:
    """Return the exact median of each column per key, using the lower middle value for even counts.

    Values are counted, then ranked in bands of ``band_width``. ``rows`` is read twice.
    """
    grouped = rows.select(
        *keys, posexplode(array(*columns)).alias("_column", "_value")
    ).groupBy(*keys, "_column", "_value")
    band = floor(col("_value") / band_width)
    ranked = with_cumulative_weight(
        grouped.count(), [*keys, "_column"], band, ["_value"], col("count")
    )
    before = col("weight_before")
    total = col("weight_total")
    median_rows = ranked.filter(
        (before * 2 < total) & ((before + col("count")) * 2 >= total)
    )
    medians = (
        F.max(when(col("_column") == i, col("_value"))).alias(name)
        for i, name in enumerate(columns)
    )
    return median_rows.groupBy(*keys).agg(*medians)
