"""Data tests: each returns offending rows; an empty result passes.

``quality_report`` evaluates a list of declared tests into one small table,
and ``enforce`` stops the job when a test of severity ``error`` fails.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import bounded_broadcast

log = logging.getLogger(__name__)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values that occur more than once, with their row counts.

    The count is a hash aggregate with map-side combining, so a value held
    by a third of the rows still costs one partial row per map task.
    """
    return (df.filter(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
              .filter(F.col("occurrences") > 1))


def check_relationships(child: DataFrame, column: str, parent: DataFrame,
                        parent_column: str) -> DataFrame:
    """Child rows whose non-null ``column`` has no parent row."""
    keys = bounded_broadcast(parent.select(F.col(parent_column).alias("_parent_key")).distinct())
    return (child.filter(F.col(column).isNotNull())
                 .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Non-null values outside ``values``, one row per value with its count."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
              .groupBy(column).agg(F.count(F.lit(1)).alias("failures")))


def check_forbidden_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows holding a banned value."""
    return df.filter(F.col(column).isin(list(values)))


@dataclass(frozen=True)
class DataTest:
    """A declared test of one column of one table."""

    table: str
    check: str            # not_null, unique, relationships, accepted_values
    column: str
    severity: str = "warn"  # warn reports; error fails the job
    options: Mapping = field(default_factory=dict)


def _table_failures(df: DataFrame, tests: Sequence[DataTest],
                    tables: Mapping[str, DataFrame]) -> DataFrame:
    """Failures of a table's not_null, accepted_values and relationships tests,
    all counted in one aggregate over one scan of the table.

    A relationships test joins the distinct parent keys (broadcast when small)
    with a match flag, so it adds no shuffle of the table's rows.
    """
    aggs = []
    for i, t in enumerate(tests):
        c = F.col(t.column)
        if t.check == "not_null":
            agg = F.count_if(c.isNull())
        elif t.check == "accepted_values":
            vals = list(t.options["values"])
            agg = F.count_distinct(F.when(c.isNotNull() & ~c.isin(vals), c))
        elif t.check == "relationships":
            key, flag = f"_ref_key_{i}", f"_ref_hit_{i}"
            parent = tables[t.options["to"]].select(F.col(t.options["field"]).alias(key))
            keys = bounded_broadcast(parent.distinct().withColumn(flag, F.lit(True)))
            df = df.join(keys, c == F.col(key), "left")
            agg = F.count_if(c.isNotNull() & F.col(flag).isNull())
        else:
            raise ValueError(f"unknown check {t.check}")
        aggs.append(agg.cast("long").alias(f"_failures_{i}"))
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(t.table).alias("table_name"), F.lit(t.check).alias("check_name"),
                 F.lit(t.column).alias("column_name"), F.lit(t.severity).alias("severity"),
                 F.col(f"_failures_{i}").alias("failures"))
        for i, t in enumerate(tests)])).alias("t")).select("t.*")


def _unique_failures(df: DataFrame, t: DataTest) -> DataFrame:
    return check_unique(df, t.column).agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit(t.table).alias("table_name"), F.lit(t.check).alias("check_name"),
        F.lit(t.column).alias("column_name"), F.lit(t.severity).alias("severity"), "failures")


def quality_report(tables: Mapping[str, DataFrame], tests: Sequence[DataTest]) -> DataFrame:
    """One row per test: table, check, column, severity, failures, status.

    Per table, the row-level tests share one scan and one aggregate; each
    unique test is one grouped count.  ``status`` is 'pass' when nothing
    fails, else the test's severity.
    """
    parts = []
    by_table: dict[str, list[DataTest]] = {}
    for t in tests:
        if t.check == "unique":
            parts.append(_unique_failures(tables[t.table], t))
        else:
            by_table.setdefault(t.table, []).append(t)
    for table, table_tests in by_table.items():
        parts.append(_table_failures(tables[table], table_tests, tables))
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")))


class DataTestFailure(RuntimeError):
    """Raised after reporting when a test of severity 'error' fails."""


def enforce(report: DataFrame) -> list:
    """Log every test result and raise if any has status 'error'.

    The report has one row per declared test, so it is collected.
    """
    results = report.collect()
    for r in results:
        level = logging.ERROR if r.status == "error" else (
            logging.WARNING if r.status == "warn" else logging.INFO)
        log.log(level, "%s %s(%s): %s failures, %s", r.table_name, r.check_name,
                r.column_name, r.failures, r.status)
    errors = [r for r in results if r.status == "error"]
    if errors:
        raise DataTestFailure(
            "failing error tests: " + ", ".join(
                f"{r.table_name}.{r.check_name}({r.column_name})={r.failures}" for r in errors))
    return results
