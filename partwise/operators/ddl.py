"""Create tables from the DDL that runs have recorded."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple, dataclass
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from partwise.operators.history import manifest_target
from partwise.session import cut_lineage, scratch_path, unique_table_name

_COLUMN = re.compile(r"\s*`([^`]+)`\s+(\S.*?)\s*\Z", re.S)

#: Statements that run side by side, and tables whose names and columns are held for them at a time.
STATEMENTS, TABLES = 16, 4096


@dataclass(frozen=True)
class TableColumn:
    name: str
    data_type: str
    is_partition: bool


def _items(text: str, at: int) -> tuple[list[str], int]:
    """Parts of the bracket that opens at ``at``, split at its own commas, and the place after it."""
    depth, start, parts = 0, at + 1, []
    for i in range(at, len(text)):
        depth += (text[i] in "(<") - (text[i] in ")>")
        if depth == 0 or (depth == 1 and text[i] == ","):
            parts.append(text[start:i])
            start = i + 1
        if depth == 0:
            return parts, i + 1
    raise ValueError("a bracket is not closed")


def columns_of(ddl: str) -> list[TableColumn]:
    """Data and partition columns of a CREATE TABLE statement with quoted names; ValueError if it has another form."""
    if not re.match(r"\s*CREATE\s", ddl, re.I) or "(" not in ddl:
        raise ValueError("no CREATE TABLE statement with columns")
    data, end = _items(ddl, ddl.index("("))
    keyed = re.match(r"\s*PARTITIONED\s+BY\s*(?=\()", ddl[end:], re.I)
    keys = _items(ddl, end + keyed.end())[0] if keyed else []
    found = []
    for part, is_key in [(p, False) for p in data] + [(p, True) for p in keys]:
        column = _COLUMN.match(part)
        if not column:
            raise ValueError(f"no column definition: {part.strip()[:200]}")
        found.append(TableColumn(column[1].lower(), " ".join(column[2].lower().split()), is_key))
    return found


def _read(ddl: str) -> tuple[list[tuple] | None, str | None]:
    """Columns of a statement, or why it cannot be read."""
    try:
        return [astuple(c) for c in columns_of(ddl)], None
    except ValueError as error:
        return None, str(error)


def restore_tables(spark: SparkSession, manifests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Create every target table from its newest recorded DDL; tables that exist stay as they are.

    Each table gets a new folder, as files of the lost one may still lie where it
    was. Returns the columns restored, and the targets whose DDL could not be read or
    used, with the reason.
    """
    order = F.struct(F.col("environment.start_at"), F.col("execution_id"), F.col("job_id"))
    newest = manifests.where("artifacts.original_ddl is not null").groupBy(manifest_target(manifests).alias("target_table")).agg(F.max_by("artifacts.original_ddl", order).alias("ddl"))
    read = F.udf(lambda ddl: _read(ddl), "columns array<struct<name: string, data_type: string, is_partition: boolean>>, error string")
    # stored, so that the columns returned are those of the tables created
    tables = cut_lineage(newest.where("target_table is not null").select("target_table", read("ddl").alias("read")).select("target_table", "read.*"))

    def run(statement: str) -> str | None:
        try:
            spark.sql(statement)
        except Exception as error:
            return str(error)

    def create(row: Row) -> str | None:
        database, _, table = row.target_table.rpartition(".")
        listed = ", ".join(f"`{c.name}` {c.data_type}" for c in row.columns)
        keys = ", ".join(f"`{c.name}`" for c in row.columns if c.is_partition)
        return databases[database] or run(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({listed}) USING parquet"
            + (f" PARTITIONED BY ({keys})" if keys else "") + f" LOCATION '{folder}/{unique_table_name(row.target_table)}'")

    folder, databases, failed = scratch_path(spark, "restored"), {}, []
    rows = tables.where("error is null").toLocalIterator()
    # the catalog takes a statement for each table; most of its time is planning, which threads share
    with ThreadPoolExecutor(STATEMENTS) as pool:
        while batch := list(islice(rows, TABLES)):
            new = list({r.target_table.rpartition(".")[0] for r in batch} - databases.keys())
            databases.update(zip(new, pool.map(lambda d: run(f"CREATE DATABASE IF NOT EXISTS `{d}`"), new)))
            failed += [(r.target_table, error) for r, error in zip(batch, pool.map(create, batch)) if error is not None]
    unused = spark.createDataFrame(failed, "target_table string, error string")
    columns = tables.where("error is null").join(unused, "target_table", "left_anti").select("target_table", F.posexplode("columns").alias("at", "column"))
    return (
        columns.select("target_table", (F.col("at") + 1).alias("position"), F.col("column.name").alias("column_name"), "column.data_type", "column.is_partition"),
        tables.where("error is not null").select("target_table", "error").unionAll(unused),
    )
