"""Partition key text as Column expressions.

Keys are stored as text in one of several styles:

========== ============ =======================
style      pattern      example
========== ============ =======================
anomesdia  yyyyMMdd     ``20240310``
anomes     yyyyMM       ``202403``
data       yyyy-MM-dd   ``2024-03-10``
ano        yyyy         ``2024``
mes        MM           ``03``
========== ============ =======================

Composite keys use one column per part (``year``/``month``/``day`` or
``ano``/``mes``/``dia``). Every function here is a pure Column expression, so
it runs inside whole-stage codegen and can key a fact table of any size.
Malformed values never raise: they pass through unchanged or give null, as
each function documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output pattern of each single-column key style.
STYLE_PATTERNS: dict[str, str] = {
    "anomesdia": "yyyyMMdd",
    "anomes": "yyyyMM",
    "data": "yyyy-MM-dd",
    "ano": "yyyy",
    "mes": "MM",
}

# Key names by the calendar unit they stand for.
DAY_NAMES = ("anomesdia", "data", "day", "dia")
MONTH_NAMES = ("anomes", "month", "mes")
YEAR_NAMES = ("ano", "year")

# Value Hive and Spark write for a null partition value.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

DAY, MONTH, YEAR = "day", "month", "year"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_date_strict(value: Column | str, pattern: str) -> Column:
    """Parse text with ``pattern``; null when it does not form a real date."""
    return F.try_to_date(_col(value), pattern)


def parse_key(value: Column | str) -> Column:
    """Date of a key in any single-column style, or null.

    Text with a dash reads as year-month-day with one- or two-digit month and
    day, six characters as ``yyyyMM`` (day 1), anything else by its first eight
    characters as ``yyyyMMdd``.
    """
    v = _col(value)
    return (
        F.when(v.contains("-"), to_date_strict(v, "yyyy-M-d"))
        .when(F.length(v) == 6, to_date_strict(v, "yyyyMM"))
        .otherwise(to_date_strict(F.substring(v, 1, 8), "yyyyMMdd"))
    )


def partition_key(value: Column | str, style: Column | str) -> Column:
    """Reformat a raw key in ``style``; values that do not parse pass through."""
    v = _col(value)
    parsed = parse_key(v)
    s = _col(style) if not isinstance(style, str) else F.lit(style)
    formatted = None
    for name, pattern in STYLE_PATTERNS.items():
        branch = F.date_format(parsed, pattern)
        formatted = F.when(s == name, branch) if formatted is None else formatted.when(s == name, branch)
    formatted = formatted.otherwise(F.date_format(parsed, "yyyy-MM-dd"))
    return F.when(parsed.isNull(), v).otherwise(formatted)


def expand_date_keys(value: Column | str) -> Column:
    """Six date forms of a raw key, as a struct.

    Non-digits are stripped; 8 digits read ``yyyyMMdd``, 6 ``yyyyMM`` (day 1),
    4 ``yyyy`` (1 January). Anything else, or a date that is not real, gives
    the input in all six fields.
    """
    v = _col(value)
    digits = F.regexp_replace(v, "[^0-9]", "")
    n = F.length(digits)
    parsed = (
        F.when(n == 8, to_date_strict(digits, "yyyyMMdd"))
        .when(n == 6, to_date_strict(digits, "yyyyMM"))
        .when(n == 4, to_date_strict(digits, "yyyy"))
    )

    def form(pattern: str) -> Column:
        return F.when(parsed.isNull(), v).otherwise(F.date_format(parsed, pattern))

    return F.struct(
        form("yyyyMMdd").alias("anomesdia"),
        form("yyyyMM").alias("anomes"),
        form("yyyy-MM-dd").alias("data"),
        form("yyyy").alias("year"),
        form("MM").alias("month"),
        form("dd").alias("day"),
    )


def unit_of_key_name(name: Column | str) -> Column:
    """Calendar unit a single key name implies: first match wins.

    ``anomesdia`` or ``data`` mean days, ``anomes`` months, ``ano`` or
    ``year`` years; anything else gives null (no shift).
    """
    n = _col(name)
    return (
        F.when(n.contains("anomesdia") | n.contains("data"), F.lit(DAY))
        .when(n.contains("anomes"), F.lit(MONTH))
        .when(n.contains("ano") | n.contains("year"), F.lit(YEAR))
    )


def shift_date(day: Column, unit: Column | str, steps: Column | int) -> Column:
    """Move a date back by ``steps`` units (day, month or year)."""
    u = F.lit(unit) if isinstance(unit, str) else unit
    n = F.lit(steps) if isinstance(steps, int) else steps
    return (
        F.when(u == DAY, F.date_sub(day, n))
        .when(u == MONTH, F.add_months(day, -n))
        .when(u == YEAR, F.add_months(day, -n * 12))
        .otherwise(day)
    )


def lag_key(value: Column | str, key_name: Column | str, lag: Column | int) -> Column:
    """Move a single-column key back by ``lag`` units of its key name.

    Day keys may be ``yyyyMMdd`` or ``yyyy-MM-dd``, month keys ``yyyyMM`` or
    ``yyyy-MM``, year keys ``yyyy``; the result keeps the input's form.
    Anything that does not parse, and key names with no unit, pass through.
    """
    v = _col(value)
    unit = unit_of_key_name(_col(key_name) if not isinstance(key_name, str) else F.lit(key_name))
    n = F.lit(lag) if isinstance(lag, int) else lag

    def shifted(pattern: str, regex: str, u: str) -> tuple[Column, Column]:
        cond = (unit == u) & v.rlike(regex)
        moved = F.date_format(shift_date(to_date_strict(v, pattern), u, n), pattern)
        return cond, moved

    cases = [
        shifted("yyyyMMdd", r"^\d{8}$", DAY),
        shifted("yyyy-MM-dd", r"^\d{4}-\d{2}-\d{2}$", DAY),
        shifted("yyyyMM", r"^\d{6}$", MONTH),
        shifted("yyyy-MM", r"^\d{4}-\d{2}$", MONTH),
        shifted("yyyy", r"^\d{4}$", YEAR),
    ]
    expr = None
    for cond, moved in cases:
        expr = F.when(cond, moved) if expr is None else expr.when(cond, moved)
    return F.coalesce(expr, v)


def spec_parts(spec: Column | str) -> Column:
    """Split ``k1=v1/k2=v2`` into an array of ``struct(name, value)``.

    Each part is split at its first ``=``; a part without one has a null value.
    """
    parts = F.split(_col(spec), "/")
    return F.transform(
        parts,
        lambda p: F.struct(
            F.substring_index(p, "=", 1).alias("name"),
            F.when(F.instr(p, "=") > 0, p.substr(F.instr(p, "=") + 1, F.lit(1 << 30))).alias("value"),
        ),
    )


def join_parts(parts: Column) -> Column:
    """Inverse of :func:`spec_parts`: ``name=value`` joined by ``/``."""
    return F.array_join(F.transform(parts, lambda p: F.concat(p["name"], F.lit("="), p["value"])), "/")


def _part_value(parts: Column, names: tuple[str, ...], case_insensitive: bool = False) -> Column:
    """Value of the first part whose name is one of ``names``."""

    def match(p: Column) -> Column:
        n = F.lower(p["name"]) if case_insensitive else p["name"]
        return n.isin(*names)

    return F.get(F.filter(parts, match), 0)["value"]


def lag_composite_key(spec: Column | str, lag: Column | int) -> Column:
    """Move a ``year=/month=/day=`` spec back by ``lag`` at its finest part.

    Part names match in any case; the parts keep their order and names and
    are written zero-padded. A spec with no matching part, or whose parts do
    not form a real date, passes through.
    """
    s = _col(spec)
    parts = spec_parts(s)
    n = F.lit(lag) if isinstance(lag, int) else lag
    year = _part_value(parts, ("year",), True)
    month = _part_value(parts, ("month",), True)
    day = _part_value(parts, ("day",), True)
    unit = F.when(day.isNotNull(), F.lit(DAY)).when(month.isNotNull(), F.lit(MONTH)).when(
        year.isNotNull(), F.lit(YEAR)
    )
    digits_ok = (
        year.rlike(r"^\d{4}\z")
        & F.coalesce(month, F.lit("1")).rlike(r"^\d{1,2}\z")
        & F.coalesce(day, F.lit("1")).rlike(r"^\d{1,2}\z")
    )
    base = F.when(
        digits_ok,
        to_date_strict(
            F.concat_ws("-", year, F.coalesce(month, F.lit("1")), F.coalesce(day, F.lit("1"))),
            "yyyy-M-d",
        ),
    )
    moved = shift_date(base, unit, n)

    def rewrite(p: Column) -> Column:
        name = F.lower(p["name"])
        value = (
            F.when(name == "year", F.date_format(moved, "yyyy"))
            .when(name == "month", F.date_format(moved, "MM"))
            .when(name == "day", F.date_format(moved, "dd"))
            .otherwise(p["value"])
        )
        return F.struct(p["name"].alias("name"), value.alias("value"))

    rebuilt = join_parts(F.transform(parts, rewrite))
    return F.when(unit.isNull() | base.isNull(), s).otherwise(rebuilt)


def spec_date(spec: Column | str) -> Column:
    """First day a partition spec stands for, or null.

    Understands single keys (``anomesdia``, ``data``, ``anomes``, ``ano``,
    ``year``) and composites of year, month and day parts in English or
    Portuguese; missing month and day are 1. Unpadded parts are accepted.
    """
    parts = spec_parts(spec)
    full_day = _part_value(parts, ("anomesdia",))
    iso_day = _part_value(parts, ("data",))
    year_month = _part_value(parts, ("anomes",))
    year = _part_value(parts, YEAR_NAMES)
    month = _part_value(parts, ("month", "mes"))
    day = _part_value(parts, ("day", "dia"))
    composite_ok = (
        year.rlike(r"^\d{4}\z")
        & F.coalesce(month, F.lit("1")).rlike(r"^\d{1,2}\z")
        & F.coalesce(day, F.lit("1")).rlike(r"^\d{1,2}\z")
    )
    composite = F.when(
        composite_ok,
        to_date_strict(
            F.concat_ws("-", year, F.coalesce(month, F.lit("1")), F.coalesce(day, F.lit("1"))),
            "yyyy-M-d",
        ),
    )
    return (
        F.when(full_day.isNotNull(), F.when(full_day.rlike(r"^\d{8}\z"), to_date_strict(full_day, "yyyyMMdd")))
        .when(iso_day.isNotNull(), F.when(iso_day.rlike(r"^\d{4}-\d{2}-\d{2}\z"), to_date_strict(iso_day, "yyyy-MM-dd")))
        .when(year_month.isNotNull(), F.when(year_month.rlike(r"^\d{6}\z"), to_date_strict(year_month, "yyyyMM")))
        .otherwise(composite)
    )


def spec_grain(spec: Column | str) -> Column:
    """Finest calendar unit named by a spec's parts: day, month, year or null."""
    names = F.transform(spec_parts(spec), lambda p: F.lower(p["name"]))

    def has(group: tuple[str, ...]) -> Column:
        return F.exists(names, lambda n: n.isin(*group))

    return F.when(has(DAY_NAMES), F.lit(DAY)).when(has(MONTH_NAMES), F.lit(MONTH)).when(
        has(YEAR_NAMES), F.lit(YEAR)
    )


# ---------------------------------------------------------------------------
# Validity rules used by ingest and quality reports.


def valid_day_key(value: Column | str) -> Column:
    """``yyyyMMdd``: exactly eight digits forming a real date."""
    v = _col(value)
    return F.coalesce(v.rlike(r"^\d{8}\z") & to_date_strict(v, "yyyyMMdd").isNotNull(), F.lit(False))


def valid_month_key(value: Column | str) -> Column:
    """``yyyyMM``: exactly six digits with month 01-12."""
    v = _col(value)
    return F.coalesce(v.rlike(r"^\d{4}(0[1-9]|1[0-2])\z"), F.lit(False))


def valid_iso_day(value: Column | str) -> Column:
    """``yyyy-MM-dd``: 4-2-2 digits forming a real date."""
    v = _col(value)
    return F.coalesce(v.rlike(r"^\d{4}-\d{2}-\d{2}\z") & to_date_strict(v, "yyyy-MM-dd").isNotNull(), F.lit(False))


def ymd_date(year: Column | str, month: Column | str, day: Column | str, padded: bool) -> Column:
    """Date of year/month/day text parts, or null.

    With ``padded`` the parts must be exactly 4, 2 and 2 digits; otherwise month
    and day may have one or two digits.
    """
    y, m, d = _col(year), _col(month), _col(day)
    width = r"\d{2}" if padded else r"\d{1,2}"
    ok = y.rlike(r"^\d{4}\z") & m.rlike(rf"^{width}\z") & d.rlike(rf"^{width}\z")
    return F.when(ok, to_date_strict(F.concat_ws("-", y, m, d), "yyyy-M-d"))


def key_date(names: Sequence[str]) -> Column:
    """Date that a row's key columns stand for, or null when they are malformed.

    ``names`` is one of the single-column styles or year, month and day columns,
    which may be unpadded.
    """
    if len(names) == 3:
        return ymd_date(*names, padded=False)
    (name,) = names
    rules = {"anomesdia": (valid_day_key, "yyyyMMdd"), "anomes": (valid_month_key, "yyyyMM"), "data": (valid_iso_day, "yyyy-MM-dd")}
    valid, pattern = rules[name]
    return F.when(valid(name), to_date_strict(name, pattern))
