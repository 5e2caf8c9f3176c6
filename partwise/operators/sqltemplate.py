"""User SQL transforms with the target key's date forms bound as parameters.

Templates are Spark SQL with named markers (``:anomesdia``, ``:anomes``,
``:data``, ``:year``, ``:month``, ``:day``, ``:key``). Older templates written
with ``'{anomesdia}'`` placeholders are accepted and turned into markers, so
values are always bound as typed parameters, never pasted into the text.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.functions.keys import expand_date_keys

BOUND_NAMES = ("anomesdia", "anomes", "data", "year", "month", "day", "ano", "mes", "dia", "key")

_PLACEHOLDER = re.compile(r"\{(" + "|".join(BOUND_NAMES) + r")\}")
_TEXT = re.compile(r"'(?:[^'\\]|''|\\.)*'")


def to_markers(template: str) -> str:
    """Rewrite ``{name}`` placeholders as ``:name`` markers, within quoted text too.

    ``'{anomes}'`` becomes ``:anomes`` and ``'{anomes}%'`` becomes ``:anomes || '%'``.
    """

    def quoted(text: re.Match) -> str:
        parts = _PLACEHOLDER.split(text[0][1:-1])
        if len(parts) == 1:
            return text[0]
        pieces = [f":{x}" if i % 2 else f"'{x}'" for i, x in enumerate(parts) if i % 2 or x]
        return pieces[0] if len(pieces) == 1 else f"({' || '.join(pieces)})"

    return _PLACEHOLDER.sub(r":\1", _TEXT.sub(quoted, template))


def key_parameters(spark: SparkSession, key: str) -> dict[str, str]:
    """The six date forms of ``key`` (plus Portuguese aliases and ``key``)."""
    forms = spark.range(1).select(expand_date_keys(F.lit(key)).alias("f")).first()["f"].asDict()
    forms.update({"ano": forms["year"], "mes": forms["month"], "dia": forms["day"], "key": key})
    return forms


def run_template(
    spark: SparkSession, template: str, key: str, views: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Run ``template`` for one target key.

    ``views`` are registered as temporary views under their names first, so the
    template can name its sources. Only markers present in the text are bound.
    """
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    text = to_markers(template)
    params = key_parameters(spark, key)
    used = {n: v for n, v in params.items() if re.search(rf":{n}\b", text)}
    return spark.sql(text, args=used)
