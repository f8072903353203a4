"""One spelling for labels that differ only in case, width or outer white space.

Spellings are counted first, so everything after that works on distinct labels
however many rows share one.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.inventory import Inventory

# Characters with the Unicode property White_Space.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")

# Table, column and domain of each label; labels of one domain are compared with each other.
LABELS = (("stored_files", "file_type", "file_type"), ("disks", "company", "company"), ("ram_modules", "company", "company"))


def folded(label: str) -> str:
    """What spellings of one label have in common."""
    once = unicodedata.normalize("NFKC", label).casefold()
    return unicodedata.normalize("NFKC", once).strip(WHITE_SPACE)


def unified_labels(inv: Inventory, stage: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``domain, label, unified, row_count``: the spelling that most rows of a group have, or the first by bytes.

    Null labels aren't spellings and have no row.
    """
    @F.pandas_udf("string")
    def fold(labels: pd.Series) -> pd.Series:
        return labels.map(folded)

    held = None
    for table, column, domain in LABELS:
        part = inv.tables()[table].where(F.col(column).isNotNull()).groupBy(F.lit(domain).alias("domain"), F.col(column).alias("label")).count()
        held = part if held is None else held.unionByName(part)
    spellings = stage(held.groupBy("domain", "label").agg(F.sum("count").alias("row_count")).withColumn("folded", fold("label")), "spellings")
    best = spellings.groupBy("domain", "folded").agg(F.min(F.struct((-F.col("row_count")).alias("less"), "label")).alias("best"))
    return spellings.join(best, ["domain", "folded"]).select("domain", "label", F.col("best.label").alias("unified"), "row_count")


def unify_labels(inv: Inventory, stage: Callable[[DataFrame, str], DataFrame]) -> tuple[DataFrame, Inventory]:
    """The unified labels, and the inventory with their spellings; rows stay as they are otherwise."""
    found = stage(unified_labels(inv, stage), "unified")
    tables = inv.tables()
    for table, column, domain in LABELS:
        # Only spellings that change are looked up; a label that most rows have isn't among them.
        changed = found.where((F.col("domain") == domain) & (F.col("label") != F.col("unified"))).select(F.col("label").alias(column), "unified")
        tables[table] = (tables[table].join(changed, column, "left").withColumn(column, F.coalesce("unified", column))
                         .select(tables[table].columns))
    return found, Inventory.from_tables(tables)
