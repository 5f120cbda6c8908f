"""Constraint checks for the rows a migration would add or change.

Plain Parquet tables enforce no NOT NULL, length, primary or foreign key rule, so every stage
checks its candidate rows itself before anything is written. A check is an array of
``(column_name, rule)`` structs per row, built from ``when`` expressions; violations are that array
exploded. Foreign keys are resolved by the stage's own joins and passed in as conditions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.schemas import TABLE_RULES

VIOLATIONS = "_violations"


def rule_checks(table: str, extra: list[tuple[str, str, Column]] | None = None) -> Column:
    """Array of the (column_name, rule) pairs a row of ``table`` breaks; empty when it is valid.

    ``extra`` adds (column_name, rule, broken) triples such as ``no_parent`` for unresolved keys.
    """
    rules = TABLE_RULES[table]
    checks: list[Column] = []
    for name in rules.not_null:
        checks.append(_check(name, "not_null", F.col(name).isNull()))
    for name, limit in rules.max_length.items():
        checks.append(_check(name, "max_length", F.length(F.col(name)) > limit))
    for name, rule, broken in extra or []:
        checks.append(_check(name, rule, broken))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def _check(column_name: str, rule: str, broken: Column) -> Column:
    return F.when(
        F.coalesce(broken, F.lit(False)),
        F.struct(F.lit(column_name).alias("column_name"), F.lit(rule).alias("rule")),
    )


def explode_violations(
    df: DataFrame, table: str | Column, column: str = VIOLATIONS, key: str | None = None
) -> DataFrame:
    """One row per broken rule: table_name, _seq, column_name, rule (and ``key`` when given).

    ``table`` is a table name, or a Column over the exploded struct ``v`` (``v.table_name``) when
    one candidate row checks several tables. ``key`` names a column carried along to identify the
    offending record in messages.
    """
    table_col = F.lit(table) if isinstance(table, str) else table
    carried = [F.col(key).alias("key")] if key else []
    out = [table_col.alias("table_name"), "_seq", "v.column_name", "v.rule"] + (["key"] if key else [])
    return df.select("_seq", *carried, F.explode(F.col(column)).alias("v")).select(*out)


def is_valid(column: str = VIOLATIONS) -> Column:
    return F.size(F.col(column)) == 0
