"""Build small summary reports from several tables using unions instead of joins."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.rules import Rules


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    # Spark analyses each union eagerly; a balanced tree avoids quadratic analysis time.
    middle = len(dfs) // 2
    return union_by_name(dfs[:middle]).unionByName(
        union_by_name(dfs[middle:]), allowMissingColumns=True
    )


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_by_name(dfs)
    return unioned.agg(*[F.max(column).alias(column) for column in unioned.columns])


def count_rows(df: DataFrame, name: str) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(F.count("*").alias(name))


def count_grid(
    grid: Mapping[str, Mapping[str, DataFrame]],
    name: str,
    known: DataFrame | None = None,
) -> DataFrame:
    """Return a pivot table of row counts, with a row per outer key and a column per inner key.

    All DataFrames are counted in one stage. Cells missing from `grid` default to 0. Precomputed
    counts in `known`, which has the same layout, are added to the matching cells.
    """
    row_labels = list(grid)
    precomputed_cols = [] if known is None else known.drop(name).columns
    columns = list(
        dict.fromkeys(
            column for names in (*grid.values(), precomputed_cols) for column in names
        )
    )
    cell_dfs = [
        df.selectExpr(
            f"{row_labels.index(row_label)} as line", f"{columns.index(column)} as cell"
        )
        for row_label, dfs_by_column in grid.items()
        for column, df in dfs_by_column.items()
    ]
    placeholder_rows = cell_dfs[0].sparkSession.range(
        0, len(row_labels), numPartitions=1
    )
    entries = union_by_name(
        [*cell_dfs, placeholder_rows.selectExpr("int(id) as line", "-1 as cell")]
    )
    entries = entries.selectExpr("*", "1L as rows")
    if known is not None:
        precomputed_counts = known.unpivot(name, precomputed_cols, "column", "rows")
        entries = entries.union(
            precomputed_counts.select(
                _index(row_labels, name), _index(columns, "column"), "rows"
            )
        )
    agg_exprs = [
        F.expr(f"zeroifnull(sum(if(cell = {n}, rows, 0)))").alias(column)
        for n, column in enumerate(columns)
    ]
    counts = entries.groupBy("line").agg(*agg_exprs)
    return counts.select(F.get(F.lit(row_labels), "line").alias(name), *columns)


def row_counts(tables: Mapping[str, DataFrame], name: str = "tbl") -> DataFrame:
    """Return the `row_count` of each table, including empty tables."""
    return count_grid({table: {"row_count": df} for table, df in tables.items()}, name)


def count_violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Count `violations` per `rule_name` in one scan, including rules with no violations."""
    counts = df.agg(
        *[F.count_if(is_violated).alias(name) for name, is_violated in rules.items()]
    )
    return counts.unpivot([], list(rules), "rule_name", "violations")


def _index(names: list[str], column: str) -> Column:
    return (F.array_position(F.lit(names), F.col(column)) - 1).cast("int")
