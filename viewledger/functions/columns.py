"""Small helpers for building columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def evaluate_once(**columns: Column) -> Column:
    """Project expensive columns through a generator so that each is evaluated once per row.

    Predicate pushdown inlines a projected expression into every filter that uses it, which would
    parse the same text once per predicate. Catalyst cannot push a filter below the generator that
    produces the column. Use this at most once per `select`.
    """
    return F.inline(
        F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
    )
