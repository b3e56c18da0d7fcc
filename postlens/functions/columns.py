"""Small helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, like `selectExpr` but for use in `agg`."""
    return [F.expr(expression) for expression in expressions]


def prevent_filter_pushdown(column: Column) -> Column:
    """Wrap `column` so downstream filters reuse its result instead of being pushed down and re-evaluating it."""
    return F.explode(F.array(column))
