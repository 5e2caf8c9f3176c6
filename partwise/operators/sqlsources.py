"""Find the tables that jobs read in their SQL, declared or not.

Spark's own parser reads each statement. Its plan is searched for tables, so
comments, quoted text, letter case and quotes around names make no difference.
Job specs are metadata, one statement for each job, and are parsed by the driver.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.functions.keys import spec_parts
from partwise.operators.readiness import declared_sources, latest_partition, listing_rows
from partwise.operators.sqltemplate import to_markers


def _names(nodes: object, known: frozenset[str]) -> Iterator[str]:
    """Tables in a parsed plan, without the names in ``known``, which WITH parts around it define."""
    if isinstance(nodes, dict):
        nodes = list(nodes.values()) if "class" not in nodes else [nodes]
    if not isinstance(nodes, list):
        return
    if not (nodes and isinstance(nodes[0], dict) and "class" in nodes[0]):
        for node in nodes:
            yield from _names(node, known)
        return
    # a tree comes as a list, each node before its children
    left = nodes[::-1]

    def tree(known: frozenset[str]) -> Iterator[str]:
        node = left.pop()
        if node["class"].endswith(".UnresolvedRelation"):
            name = node["multipartIdentifier"][1:-1].replace(", ", ".").lower()
            if name not in known:
                yield name
        for part in node.get("cteRelations") or ():
            name = part["_1"].lower()
            yield from _names(part["_2"], known | {name} if node.get("allowRecursion") else known)
            known = known | {name}
        for field, value in node.items():
            if field != "cteRelations":
                yield from _names(value, known)
        for _ in range(node["num-children"]):
            yield from tree(known)

    while left:
        yield from tree(known)


def tables_in_sql(spark: SparkSession, text: str) -> list[str]:
    """Distinct tables that a statement reads, in lower case, also within joins, subqueries and WITH parts.

    Names that the statement defines itself are left out where they hold. The text may
    have the placeholders of job templates. Raises ParseException if it is no SQL.
    """
    plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(to_markers(text))
    return sorted(set(_names(json.loads(plan.toJSON()), frozenset())))


def sql_sources(jobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tables in each job's ``transform_sql`` as ``job_id, source_table``, and jobs that cannot be parsed with the ``error``."""
    spark = jobs.sparkSession
    found, faulty = [], []
    for job_id, text in jobs.select("job_id", "transform_sql").toLocalIterator():
        try:
            found.extend((job_id, name) for name in tables_in_sql(spark, text or ""))
        except ParseException as error:
            faulty.append((job_id, str(error)))
    return spark.createDataFrame(found, "job_id long, source_table string"), spark.createDataFrame(faulty, "job_id long, error string")


def with_sql_sources(jobs: DataFrame, found: DataFrame, listing: DataFrame) -> DataFrame:
    """``jobs`` with the tables in their SQL added to ``sources``, where these lack them.

    An added source has the key names that the listing shows for it and no lag, so
    freshness, readiness checks and lineage treat it like a declared one. Tables
    that the listing lacks are left out, as their keys are unknown.
    """
    keys = listing_rows(listing).groupBy(F.col("table_name").alias("source_table")).agg(
        F.min(F.transform(spec_parts("partition_spec"), lambda p: p["name"])).alias("key_names"))
    declared = declared_sources(jobs).select("job_id", "source_table")
    new = found.join(declared, ["job_id", "source_table"], "left_anti").join(keys, "source_table")
    source = F.struct("source_table", "key_names", F.lit(0).alias("lag"))
    added = new.groupBy("job_id").agg(F.sort_array(F.collect_list(source)).alias("_added"))
    every = F.concat(F.coalesce("sources", F.array()), F.coalesce("_added", F.array()))
    return jobs.join(added, "job_id", "left").withColumn("sources", every.cast(jobs.schema["sources"].dataType)).select(*jobs.columns)


def source_snapshot(jobs: DataFrame, found: DataFrame, listing: DataFrame, keys: DataFrame) -> DataFrame:
    """Each job's tables with their keys and newest partition, and whether the job declares them.

    ``keys`` has ``source_table`` and ``partition_keys`` of every table in the
    catalog; other tables have no rows.
    """
    declared = declared_sources(jobs).select("job_id", "source_table", F.lit(True).alias("declared")).distinct()
    latest = latest_partition(listing).select(F.col("table_name").alias("source_table"), F.col("latest_spec").alias("latest_partition"))
    rows = found.join(keys, "source_table").join(declared, ["job_id", "source_table"], "left").join(latest, "source_table", "left")
    return rows.select("job_id", "source_table", F.coalesce("declared", F.lit(False)).alias("declared"), "partition_keys", "latest_partition")
