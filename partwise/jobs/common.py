"""Shared pieces of the ready-made jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from partwise.operators.loads import Target
from partwise.session import scratch_path, unique_table_name
from partwise.sources import read_table


@dataclass(frozen=True)
class Workspace:
    """Fresh folder and table names for one job run."""

    root: str

    def target(self, label: str, keys: tuple[str, ...]) -> Target:
        return Target(unique_table_name(label), f"{self.root}/{label}", keys)

    def path(self, label: str) -> str:
        return f"{self.root}/{label}"


def workspace(spark: SparkSession, label: str) -> Workspace:
    return Workspace(scratch_path(spark, label))


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def day_keys(first: str, last: str) -> list[str]:
    """Every ``yyyyMMdd`` key from ``first`` to ``last`` inclusive."""
    import datetime as dt

    a = dt.datetime.strptime(first, "%Y%m%d").date()
    b = dt.datetime.strptime(last, "%Y%m%d").date()
    return [(a + dt.timedelta(days=i)).strftime("%Y%m%d") for i in range((b - a).days + 1)]
