"""Routing money rows: old money to the lookup, and rows to named outputs by predicate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route_old(money: DataFrame) -> DataFrame:
    """'lookup' for money the producer marked as old, else 'current'; nothing else matters."""
    return money.withColumn(
        "route", F.when(F.col("is_old_money_event"), F.lit("lookup")).otherwise(F.lit("current"))
    )


def default_predicates() -> dict[str, Column]:
    """The stock routes: large amounts, no session, old money and non-euro currency."""
    return {
        "large": F.col("amount") >= F.lit(1000),
        "no_session": F.col("user_session_id").isNull(),
        "old": F.col("is_old_money_event"),
        "foreign_currency": F.col("currency") != F.lit("EUR"),
    }


def split_by_predicates(rows: DataFrame, predicates: dict[str, Column] | None = None) -> DataFrame:
    """One output row per (row, route) whose predicate holds; a null predicate counts as false.

    A row can land in several routes or in none. Write with ``partitionBy("route")``
    to get one output per route name.
    """
    predicates = predicates if predicates is not None else default_predicates()
    tags = [F.when(F.coalesce(p, F.lit(False)), F.lit(name)) for name, p in predicates.items()]
    return rows.withColumn("route", F.explode(F.array_compact(F.array(*tags))))
