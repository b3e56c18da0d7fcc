"""Data quality checks that count integrity constraint violations in the six post tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from postlens.functions.columns import exprs
from postlens.sources.tables import (
    POST_CLUSTERS,
    POST_CREDIBILITY,
    POST_SENTIMENT,
    POST_VECTORS,
    POSTS_CLEAN,
    Table,
)

PARENT_TABLES = {
    POST_VECTORS: POSTS_CLEAN,
    POST_CLUSTERS: POST_VECTORS,
    POST_SENTIMENT: POSTS_CLEAN,
    POST_CREDIBILITY: POSTS_CLEAN,
}


def audit_integrity(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one row per table and rule, with the table's row count and the number of violations.

    The rules are 'null_key' and 'repeated_key' and, where they apply, 'orphan' (no row in the parent
    table), 'null_value' (a required column is null) and 'wrong_width' (wrong embedding dimension).
    """
    audit_dfs = [
        _audit_table(table, df, tables.get(PARENT_TABLES.get(table)))
        for table, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, audit_dfs)


def table_sizes(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the column, row and null cell counts of each table."""
    size_dfs = [
        df.selectExpr(
            f"'{table.name}' AS table_name",
            f"{len(table.columns)} AS n_columns",
            "count(*) AS n_rows",
            f"coalesce(sum({' + '.join(f'int({name} IS NULL)' for name in table.columns)}), 0) AS n_null_cells",
        )
        for table, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, size_dfs)


def post_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per `post_id` across all tables, with a boolean presence column for each table."""
    tagged_dfs = [
        df.selectExpr("post_id", f"{index} AS place")
        for index, df in enumerate(tables.values())
    ]
    presence_flags = [
        f"bool_or(place = {index}) AS {name}" for index, name in enumerate(tables)
    ]
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("post_id")
        .agg(*exprs(*presence_flags))
    )


def _row_violation_conditions(table: Table) -> dict[str, str]:
    conditions = {"null_key": "post_id IS NULL"}
    if required_columns := [name for name in table.required if name not in table.key]:
        conditions["null_value"] = " OR ".join(
            f"{name} IS NULL" for name in required_columns
        )
    if table is POST_VECTORS:
        conditions["wrong_width"] = f"NOT ({' AND '.join(table.rules)})"
    return conditions


def _audit_table(table: Table, df: DataFrame, parent_df: DataFrame | None) -> DataFrame:
    conditions = _row_violation_conditions(table)
    key_counts = df.groupBy("post_id").agg(
        *exprs(
            "count(*) AS n",
            *[
                f"count_if({condition}) AS {rule}"
                for rule, condition in conditions.items()
            ],
        )
    )
    violation_exprs = {
        **{rule: rule for rule in conditions},
        "repeated_key": "if(post_id IS NULL, 0, n - 1)",
    }
    if parent_df is not None:
        parent_keys = (
            parent_df.select("post_id")
            .distinct()
            .selectExpr("post_id", "true AS has_parent")
        )
        key_counts = key_counts.join(parent_keys, "post_id", "left")
        violation_exprs["orphan"] = "if(post_id IS NULL OR has_parent, 0, n)"
    map_entries = ", ".join(
        f"'{rule}', coalesce(sum({expr}), 0)" for rule, expr in violation_exprs.items()
    )
    totals = key_counts.selectExpr(
        "coalesce(sum(n), 0) AS n_rows", f"map({map_entries}) AS violations"
    )
    rule_counts = totals.selectExpr(
        "n_rows", "explode(violations) AS (rule, n_violations)"
    )
    return rule_counts.selectExpr(
        f"'{table.name}' AS table_name", "rule", "n_rows", "n_violations"
    )
