"""Render column expressions as SQL so that DataFrames and persistent views share one definition."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame


def sql_text(column: Column) -> str:
    """Return the SQL text of a column created with ``F.expr``."""
    return repr(column).removeprefix("Column<'").removesuffix("'>")


def select_list(columns: Mapping[str, Column]) -> str:
    """Render ``F.expr`` columns as a comma-separated SELECT list, aliased by their keys."""
    return ", ".join(
        f"{sql_text(column)} AS {name}" for name, column in columns.items()
    )


def apply_sql(df: DataFrame, build_query: Callable[..., str], *args) -> DataFrame:
    """Run the SQL returned by ``build_query(table_name, *args)`` against a DataFrame.

    Spark uncaches the underlying plan when it drops the temporary view, so the view is created
    from a copy of the caller's plan.
    """
    return df.sparkSession.sql(build_query("{rows}", *args), rows=df.filter("true"))
