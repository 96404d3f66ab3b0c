"""Stateless projections, filters and routing of readings.

One expression serves batch tables and streams alike.  Where a job has several
outputs, the outputs are written in one pass: a route column decides the
folder, so the input is scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.numbers import remainder


def map_project(df: DataFrame, keep: Sequence[str] = ("seq", "sensor_id")) -> DataFrame:
    """One output per input: the chosen columns, unchanged, nulls kept."""
    return df.select(*keep)


def filter_rows(df: DataFrame, column: str = "sensor_id", excluded: str = "1") -> DataFrame:
    """Keep rows whose ``column`` is not exactly ``excluded``; nulls are kept."""
    return df.where(~F.col(column).eqNullSafe(F.lit(excluded)))


def flat_map_words(df: DataFrame, column: str = "sensor_id", order: str = "seq") -> DataFrame:
    """Zero, one or several outputs per row: ``one`` for id ``'1'``, ``two``
    twice (numbered 1 and 2) for id ``'2'``, nothing for any other id or null."""
    emitted = (
        F.when(F.col(column) == "1", F.array(F.struct(F.lit(1).alias("n"), F.lit("one").alias("word"))))
        .when(
            F.col(column) == "2",
            F.array(
                F.struct(F.lit(1).alias("n"), F.lit("two").alias("word")),
                F.struct(F.lit(2).alias("n"), F.lit("two").alias("word")),
            ),
        )
    )
    return df.select(order, F.inline(emitted))


def parity(value: Column) -> Column:
    """``value % 2`` with the sign of ``value``: 1, 0 or -1."""
    return remainder(value, 2)


def split_by_filter(df: DataFrame, value: str = "vc") -> dict[str, DataFrame]:
    """Two independent branches: ``odd`` (remainder 1) and ``even`` (remainder 0).
    A negative odd value (remainder -1) and a null match neither."""
    return {
        "odd": df.where(parity(F.col(value)) == 1),
        "even": df.where(parity(F.col(value)) == 0),
    }


def branches_as_rows(branches: dict[str, DataFrame], keep: Sequence[str], name: str = "branch") -> DataFrame:
    """All branch memberships as one table with a branch column."""
    parts = [d.select(*keep, F.lit(b).alias(name)) for b, d in branches.items()]
    return reduce(DataFrame.unionByName, parts)


def write_branches(branches: dict[str, DataFrame], path: str, fmt: str = "parquet") -> None:
    """Write each branch as its own output folder ``<path>/<branch>``."""
    for name, branch in branches.items():
        branch.write.mode("errorifexists").format(fmt).save(f"{path}/{name}")


def route_side_output(df: DataFrame, value: str = "vc", route: str = "route") -> DataFrame:
    """Exclusive routing: ``main`` when ``value % 2 == 1``, otherwise ``side``,
    including negative odd values and nulls."""
    return df.withColumn(route, F.when(parity(F.col(value)) == 1, "main").otherwise("side"))


def write_routes(routed: DataFrame, path: str, route: str = "route", fmt: str = "parquet") -> None:
    """Write every route to its own folder (``<path>/<route>=<name>``) in one pass."""
    routed.write.mode("errorifexists").partitionBy(route).format(fmt).save(path)


def threshold_alerts(df: DataFrame, value: str = "vc", limit: int = 10, flag: str = "warn") -> DataFrame:
    """Every row, flagged ``true`` when ``value > limit`` (null never warns)."""
    return df.withColumn(flag, F.coalesce(F.col(value) > limit, F.lit(False)))


def write_main_and_warnings(flagged: DataFrame, path: str, flag: str = "warn", fmt: str = "parquet") -> tuple[str, str]:
    """Write the main output and the warnings in one pass.

    ``<path>/output=main`` holds every row with all its columns, and
    ``<path>/output=warnings`` those whose ``flag`` is true.  Returns both paths.
    """
    outputs = F.when(F.col(flag), F.array(F.lit("main"), F.lit("warnings"))).otherwise(F.array(F.lit("main")))
    flagged.withColumn("output", F.explode(outputs)).write.mode("errorifexists").partitionBy("output").format(fmt).save(path)
    return f"{path}/output=main", f"{path}/output=warnings"


def key_by(df: DataFrame, key: Column, name: str = "key", partitions: int | None = None) -> DataFrame:
    """Add a computed key and place all rows of a key in one partition."""
    keyed = df.withColumn(name, key)
    return keyed.repartition(partitions, name) if partitions else keyed.repartition(name)


def one_or_other(column: str = "sensor_id", value: str = "1") -> Column:
    """``'one'`` when ``column`` is exactly ``value``, else ``'other'`` (nulls included)."""
    return F.when(F.col(column).eqNullSafe(F.lit(value)), "one").otherwise("other")


def union_all(*inputs: DataFrame) -> DataFrame:
    """Merge inputs of one schema by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), inputs)


def tagged(df: DataFrame, value: Column, source: str) -> DataFrame:
    """One input of a union: its value column and a literal source label."""
    return df.select(value.alias("value"), F.lit(source).alias("source"))


def connect_co_map(ints: DataFrame, strings: DataFrame, int_col: str, string_col: str, int_source: str, string_source: str) -> DataFrame:
    """Merge an integer input and a string input into one string output, one
    mapper per side: integers become decimal text (null stays null), strings
    pass unchanged."""
    return union_all(
        tagged(ints, F.col(int_col).cast("string"), int_source),
        tagged(strings, F.col(string_col).cast("string"), string_source),
    )
