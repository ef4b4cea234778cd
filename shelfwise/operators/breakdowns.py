"""Several groupings of the same rows in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def break_down(rows: DataFrame, breakdowns: dict[str, list[str]], measures: dict[str, Column]) -> DataFrame:
    """Aggregate ``rows`` once for each breakdown, a named list of columns; the rows are read and shuffled once.

    The result has the column ``breakdown``, all grouping columns in the order of their first use, and the measures.  Columns that a
    breakdown doesn't use are NULL; a NULL value in one that it uses is a group of its own.  No two breakdowns may use the same columns.
    """
    columns = list(dict.fromkeys(c for names in breakdowns.values() for c in names))
    unused = {name: sum(1 << i for i, c in enumerate(reversed(columns)) if c not in names) for name, names in breakdowns.items()}
    if len(set(unused.values())) < len(unused):
        raise ValueError("two breakdowns use the same columns")
    label = F.lit(None).cast("string")
    for name, bits in unused.items():
        label = F.when(F.col("_unused") == bits, name).otherwise(label)
    grouped = rows.groupingSets([[F.col(c) for c in names] for names in breakdowns.values()], *[F.col(c) for c in columns])
    return (grouped.agg(F.grouping_id().alias("_unused"), *[m.alias(name) for name, m in measures.items()])
            .select(label.alias("breakdown"), *columns, *measures))
