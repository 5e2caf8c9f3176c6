"""Check the SQL of load jobs before anything is loaded.

Spark analyses each job's query against empty views that have the columns of its
sources, so no row is read and no table is written. Jobs are checked after the jobs
whose targets they read. Job specs are metadata, and are checked by the driver.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from partwise.operators.sqlsources import tables_in_sql
from partwise.operators.sqltemplate import key_parameters, to_markers
from partwise.session import unique_table_name

SYNTAX, TABLE, COLUMN, OTHER, KEY = "SYNTAX", "TABLE", "COLUMN", "OTHER", "KEY"

#: Two names with a dot between, each with or without quotes.
_QUALIFIED = re.compile(r"(?<![\w`.])(`?)(\w+)\1\s*\.\s*(`?)(\w+)\3(?![\w`])")
#: Any real date; queries are analysed, not run.
_ANY_KEY = "20240101"


def _columns(spark: SparkSession, text: str, views: dict[str, str], dates: dict[str, str]) -> StructType:
    """Columns of a job's query, with its tables replaced by ``views``."""
    query = _QUALIFIED.sub(lambda m: views.get(f"{m[2]}.{m[4]}".lower(), m[0]), to_markers(text))
    # a job's text must be a query; commands would be run at once
    spark._jsparkSession.sessionState().sqlParser().parseQuery(query)
    return spark.sql(query, args={n: v for n, v in dates.items() if re.search(rf":{n}\b", query)}).schema


def _problem(error: AnalysisException) -> str:
    condition = error.getCondition() or ""
    if condition.startswith("TABLE_OR_VIEW_NOT_FOUND"):
        return TABLE
    return COLUMN if condition.startswith(("UNRESOLVED_COLUMN", "UNRESOLVED_USING_COLUMN", "UNRESOLVED_FIELD")) else OTHER


def preflight(jobs: DataFrame, schemas: dict[str, StructType | str]) -> DataFrame:
    """``job_id, problem, message`` for every job; both are null where its SQL is sound.

    ``schemas`` has the columns of each stored table by its name. Another job's target
    has the columns that its query gives, and exists only if that job has no problem.
    Problems, of which the first that applies is given: ``SYNTAX``, the text cannot be
    parsed; ``TABLE``, it reads a table that does not exist, which is also so for jobs that
    depend on themselves; ``COLUMN``, its tables lack a column; ``OTHER``, it is invalid for
    another reason; ``KEY``, its result lacks the column named by ``key_style``.
    """
    spark = jobs.sparkSession
    dates = key_parameters(spark, _ANY_KEY)
    views: dict[str, str] = {}

    def add_view(name: str, columns: StructType | str) -> None:
        views[name] = unique_table_name("preflight")
        spark.createDataFrame([], columns).createOrReplaceTempView(views[name])

    found: dict[int, tuple[str | None, str | None]] = {}
    reads: dict[int, set[str]] = {}
    rows = {r.job_id: r for r in jobs.select("job_id", "target_table", "key_style", "transform_sql").collect()}
    makers = defaultdict(set)
    for job_id, row in rows.items():
        name = row.target_table.strip().lower()
        if name not in schemas:
            makers[name].add(job_id)
        try:
            reads[job_id] = set(tables_in_sql(spark, row.transform_sql or ""))
        except ParseException as error:
            found[job_id] = SYNTAX, str(error)

    def check(job_id: int) -> tuple[str | None, str | None]:
        row = rows[job_id]
        absent = sorted(reads[job_id] - views.keys())
        if absent:
            return TABLE, f"not found: {', '.join(absent)}"
        try:
            columns = _columns(spark, row.transform_sql, views, dates)
        except ParseException as error:
            return OTHER, str(error)
        except AnalysisException as error:
            return _problem(error), str(error)
        key, target = row.key_style.strip().lower(), row.target_table.strip().lower()
        if key not in (name.lower() for name in columns.names):
            return KEY, f"the result has no column {key}"
        if target not in views:
            add_view(target, columns)
        return None, None

    try:
        for name, columns in schemas.items():
            add_view(name.lower(), columns)
        # each job waits for those that make its tables; jobs left at the end wait for themselves
        waits = {job_id: set().union(*(makers[name] for name in names if name in makers)) - found.keys() for job_id, names in reads.items()}
        readers = defaultdict(list)
        for job_id, others in waits.items():
            for other in others:
                readers[other].append(job_id)
        ready = sorted((job_id for job_id, others in waits.items() if not others), reverse=True)
        while ready:
            job_id = ready.pop()
            found[job_id] = check(job_id)
            for reader in readers[job_id]:
                waits[reader].discard(job_id)
                if not waits[reader]:
                    ready.append(reader)
        for job_id in waits.keys() - found.keys():
            found[job_id] = TABLE, "the job depends on its own result, or on a job that does"
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)
    return spark.createDataFrame([(job_id, *found[job_id]) for job_id in rows], "job_id long, problem string, message string")
