"""Exact deduplication by two aggregates over text digests.

Texts are equal when they are identical without white space.  Every row becomes
a short digest entry, so no text is shuffled.  Entries are dealt over ``FAN`` runs
by a hash of their row, and the first aggregate finds the row that stays for each
digest in each run.  The second one joins the runs of a digest.  It sees at most
``FAN`` entries of each, however many copies a text has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.session import Stager, new_work_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
FAN = 64


def squeezed(text: Column) -> Column:
    """The text without white space; a null text is empty."""
    out = F.coalesce(text, F.lit(""))
    for ch in WHITE_SPACE:
        out = F.replace(out, F.lit(ch), F.lit(""))
    return out


def _rank(chars: Column, doc_id: Column) -> Column:
    """Orders rows of one text: longest original first, then smallest identifier, null last."""
    return F.struct((-chars).alias("less"), doc_id.isNull().alias("unnamed"), doc_id.alias("id"))


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One digest entry per row: ``id, digest`` (SHA-256), ``chars`` and ``row_hash``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("id"),
        F.unhex(F.sha2(squeezed(F.col(text_col)), 256)).alias("digest"),
        F.char_length(text).cast("long").alias("chars"),
        F.xxhash64(text).alias("row_hash"))


def exact_copies(digests: DataFrame) -> DataFrame:
    """For each digest entry, the row that stays for its text.

    Returns ``id, digest, chars, row_hash, keep_id, group_size, kept``, one row per
    entry.  Null and blank texts are one group.  Rows without an identifier yield to
    rows that have one.  Rows that repeat the staying row's identifier and length
    can't be told from it and count as kept; ``drop_exact_copies`` leaves one of them.
    An empty table gives an empty result.
    """
    own = F.pmod(F.xxhash64("id", "row_hash"), F.lit(FAN))
    of_digest = F.pmod(F.xxhash64("digest"), F.lit(FAN))
    entries = digests.withColumn("run", own)
    merged = (entries.groupBy("run", "digest")
              .agg(F.min(_rank(F.col("chars"), F.col("id"))).alias("best"), F.count("*").alias("n")))
    groups = (merged.withColumn("run", of_digest).groupBy("run", "digest")
              .agg(F.min("best").alias("best"), F.sum("n").alias("n")).where("n > 1")
              .select(F.col("digest").alias("group_digest"), F.col("best").alias("keep"), F.col("n").alias("group_size")))
    # The answer goes back the way the entries came: first to the runs, then to their rows.
    answers = (merged.join(groups, F.col("digest") == F.col("group_digest"))
               .select(F.col("run").alias("to_run"), "group_digest", "keep", "group_size"))
    joined = entries.join(answers, (F.col("run") == F.col("to_run")) & (F.col("digest") == F.col("group_digest")), "left")
    alone = F.col("group_size").isNull()
    return joined.select(
        "id", "digest", "chars", "row_hash",
        F.when(alone, F.col("id")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | _rank(F.col("chars"), F.col("id")).eqNullSafe(F.col("keep"))).alias("kept"))


def find_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``exact_copies`` over a table of texts, whose digests are written to the shared folder once."""
    stage = Stager(docs.sparkSession, new_work_dir(docs.sparkSession, "exact-dedup"))
    return exact_copies(stage(text_digests(docs, id_col, text_col), "digests"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stay, with all their columns; one row of each text.

    Texts meet only the identifiers of dropped rows, so no text with many copies
    gathers in one task.  They meet by a merge join whatever the table's size, since
    dropped rows soon outgrow a broadcast.
    """
    stage = Stager(docs.sparkSession, new_work_dir(docs.sparkSession, "exact-dedup-rows"))
    found = stage(find_exact_copies(docs, id_col, text_col).where("group_size > 1").select("id", "row_hash", "kept"), "found")
    return rows_that_stay(docs, found.hint("merge"), id_col, text_col)


def rows_that_stay(docs: DataFrame, found: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The table without the rows that ``found`` (``id, row_hash, kept``) drops; of equal rows that it keeps, one."""
    dropped = found.where(~F.col("kept")).select(F.col("id").alias("__id"), F.col("row_hash").alias("__hash"))
    own = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    same = F.col(id_col).eqNullSafe(F.col("__id")) & (own == F.col("__hash"))
    out = docs.join(dropped, same, "left_anti")
    repeated = (found.where("kept").groupBy(F.col("id").alias("__id"), F.col("row_hash").alias("__hash"))
                .count().where("count > 1").drop("count"))
    if repeated.isEmpty():
        return out
    once = out.join(repeated, same, "left_semi").dropDuplicates([id_col, text_col])
    return out.join(repeated, same, "left_anti").unionByName(once)
