"""Column expressions built from Spark's built-in functions, so that they run in generated JVM code.

Expressions that nearly every query uses are written as SQL strings and parsed once. Building them with
``Column`` operators costs several JVM calls per operator, about a second per query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, lit

# An expression operand: a column name, a SQL expression or a number.
Operand = str | float

ColumnLike = Column | Operand


def sql(value: Operand) -> str:
    """Render an operand as parenthesized SQL, so that it is safe to combine with any operator."""
    if isinstance(value, Column):
        raise TypeError("give the name of a column or a SQL expression, not a Column")
    return f"({float(value)!r}D)" if isinstance(value, float) else f"({value})"


def to_column(value: ColumnLike) -> Column:
    """Convert an operand to a ``Column``."""
    if isinstance(value, Column):
        return value
    return expr(value) if isinstance(value, str) else lit(value)


def with_costly(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column for an expensive expression, evaluating it once even if it is referenced several times.

    Predicate pushdown inlines a projected expression into every comparison, which would parse a
    latitude five times. The optimizer cannot inline the output of a generator such as ``explode``.
    """
    return rows.withColumn(name, explode(array(value)))
