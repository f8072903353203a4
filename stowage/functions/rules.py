"""Null and range rules of the inventory tables, as column expressions.

Each entity declares its columns in stored order with a range rule.  The
first broken rule of a row is one ``when`` chain: every null rule in column
order first, then every range rule in column order, so the expression stays
inside whole-stage code generation and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITIVE = "positive"          # value must be > 0
NON_NEGATIVE = "non_negative"  # value must be >= 0

# Column order and range rule of each entity's attributes.
FILE_RULES = [("file_id", POSITIVE), ("file_type", None), ("size", NON_NEGATIVE)]
DISK_RULES = [("disk_id", POSITIVE), ("company", None), ("speed", POSITIVE),
              ("free_space", NON_NEGATIVE), ("cost", POSITIVE)]
RAM_RULES = [("ram_id", POSITIVE), ("company", None), ("size", POSITIVE)]

RULES_BY_TABLE = {
    "stored_files": FILE_RULES,
    "disks": DISK_RULES,
    "ram_modules": RAM_RULES,
    "file_placements": [("file_id", POSITIVE), ("disk_id", POSITIVE)],
    "ram_attachments": [("ram_id", POSITIVE), ("disk_id", POSITIVE)],
}


def _breaks_range(col: Column, rule: str | None) -> Column | None:
    if rule == POSITIVE:
        return col <= 0
    if rule == NON_NEGATIVE:
        return col < 0
    return None


def first_broken_rule(rules, prefix: str = "") -> Column:
    """``null_<col>`` for the first null column, else ``bad_<col>`` for the
    first out-of-range column, else null when the row passes."""
    expr = None
    steps = [(F.col(prefix + c).isNull(), f"null_{c}") for c, _ in rules]
    for c, rule in rules:
        cond = _breaks_range(F.col(prefix + c), rule)
        if cond is not None:
            steps.append((cond, f"bad_{c}"))
    for cond, label in steps:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(None).cast("string"))


def first_null_rule(columns: list[str]) -> Column:
    """``null_<col>`` for the first null column of ``columns``, else null."""
    expr = None
    for c in columns:
        expr = F.when(F.col(c).isNull(), f"null_{c}") if expr is None else expr.when(
            F.col(c).isNull(), f"null_{c}")
    return expr.otherwise(F.lit(None).cast("string"))


def row_rule_class(rules) -> Column:
    """``null`` if any column is null, ``range`` if any is out of range, else
    null: the coarse labels used when loading a snapshot."""
    any_null = None
    any_bad = None
    for c, rule in rules:
        n = F.col(c).isNull()
        any_null = n if any_null is None else (any_null | n)
        b = _breaks_range(F.col(c), rule)
        if b is not None:
            any_bad = b if any_bad is None else (any_bad | b)
    expr = F.when(any_null, "null")
    if any_bad is not None:
        expr = expr.when(any_bad, "range")
    return expr.otherwise(F.lit(None).cast("string"))


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per request: rows sharing a seq are copies of one request.

    The copies are equal in every column, so keeping any one is exact.  The
    shuffle is on seq, which is unique per request, so no key is hot.
    """
    return log.dropDuplicates(["seq"])
