"""Quality rules: a table of thresholds compiled into one projection.

``text_measures`` counts words, characters, symbols, stop words and lines of a
text with SQL functions alone.  ``RULES`` bounds ratios of these counts, and
``apply_rules`` turns the whole table into one expression per row.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.llm.exact_dedup import squeezed

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with in is it for on as was are by this from or an at not "
    "der die das und ist von zu den mit sich des auf für im dem nicht ein eine auch als "
    "le la les de et des en un une est que qui dans pour pas sur au par avec du "
    "el los las y del se con para una por su al lo como"
).split()


class Rule(NamedTuple):
    """A bound on one count divided by another."""

    name: str
    count: str
    per: str
    least: float = float("-inf")
    most: float = float("inf")


RULES = (
    Rule("word_length", "word_chars", "n_words", least=2, most=15),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("exclamations", "n_exclamations", "n_words", most=0.1),
    Rule("stop_words", "n_stop_words", "n_words", least=0.05),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.3),
    Rule("unfinished_lines", "n_ellipsis_lines", "n_lines", most=0.3),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
)


def position_bits(n: Column) -> Column:
    """How many bits of a sorted window hold its position among ``n``."""
    return F.length(F.bin(n))


def _sorted_windows(words: Column, bits: Column, n: Column) -> Column:
    """The text's three-word windows, each as one long: its hash above its position.

    Sorted, equal windows are neighbours, so all repeats are found in n log n steps.  In a very
    long text some different windows look equal, as fewer bits of the hash remain.
    """
    windows = F.slice(F.transform(words, lambda w, i: F.call_function(
        "shiftleft", F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)), bits) + i), 1, F.greatest(n - 2, F.lit(0)))
    return F.sort_array(windows)


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The table with a struct ``measures`` of counts of each whole text, in place of any column of that name.

    A null or blank text has no words and no lines.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    spaced = text
    for ch in "\t\n\x0b\x0c\r":
        spaced = F.replace(spaced, F.lit(ch), F.lit(" "))
    split = docs.select(
        "*",
        F.array_remove(F.split(spaced, " "), "").alias("__words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("__lines"))
    words, lines = F.col("__words"), F.col("__lines")
    n = F.size(words)
    sorted_windows = split.select("*", _sorted_windows(words, position_bits(n), n).alias("__windows"), position_bits(n).alias("__bits"))
    windows, bits = F.col("__windows"), F.col("__bits")
    high = lambda x: F.call_function("shiftright", x, bits)
    again = F.filter(windows, lambda x, i: (high(x) == high(F.get(windows, i + 1)))
                     | ((i > 0) & (high(x) == high(F.get(windows, F.greatest(i - 1, F.lit(0)))))))
    start = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    window = lambda p: F.concat_ws(" ", *[F.get(words, (p + k).cast("int")) for k in range(3)])
    maybe = F.transform(again, lambda x: F.struct(window(x.bitwiseAND(start)).alias("window"), x.bitwiseAND(start).alias("at")))
    compared = sorted_windows.select("*", F.sort_array(maybe).alias("__maybe"))
    maybe = F.col("__maybe")
    same = lambda x, i: (x["window"] == F.get(maybe, i + 1)["window"]) | ((i > 0) & (x["window"] == F.get(maybe, F.greatest(i - 1, F.lit(0)))["window"]))
    placed = compared.select("*", F.sort_array(F.transform(F.filter(maybe, same), lambda x: x["at"])).alias("__at"))
    at = F.col("__at")
    covered = F.aggregate(F.transform(at, lambda p, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(at, i + 1) - p, F.lit(3).cast("long")))),
                          F.lit(0).cast("long"), lambda a, x: a + x)
    count = lambda c: c.cast("long")
    return placed.select(*[F.col(f"`{c}`") for c in docs.columns if c != "measures"], F.struct(
        count(n).alias("n_words"),
        count(F.char_length(squeezed(F.col(text_col)))).alias("word_chars"),
        count(F.regexp_count(text, F.lit(r"[#*$%&|<>]"))).alias("n_symbols"),
        count(F.char_length(text) - F.char_length(F.replace(text, F.lit("!"), F.lit("")))).alias("n_exclamations"),
        count(F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS)))).alias("n_stop_words"),
        count(F.size(lines)).alias("n_lines"),
        count(F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
        count(F.size(F.filter(lines, lambda x: x.endswith("...") | x.endswith("…")))).alias("n_ellipsis_lines"),
        count(F.size(F.filter(lines, lambda x: x.rlike(r"^\s*[-*•]\s")))).alias("n_bullet_lines"),
        covered.alias("n_repeat_words")).alias("measures"))


def broken_rules(measures: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the rules that a text breaks, as one array expression.

    A rule whose divisor is 0 is not broken.
    """
    def broken(rule: Rule) -> Column:
        count, per = measures[rule.count], measures[rule.per]
        bad = F.lit(False)
        if rule.least > float("-inf"):
            bad = bad | (count < per * F.lit(float(rule.least)))
        if rule.most < float("inf"):
            bad = bad | (count > per * F.lit(float(rule.most)))
        return F.when(bad & (per > 0), F.lit(rule.name))

    return F.array_compact(F.array(*[broken(r) for r in rules]))


def apply_rules(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The table with ``measures``, ``base_failed``, ``broken`` and ``kept``.

    A text fails the base test with fewer than 50 words, or with more than half of
    them in repeated three-word windows; empty and null texts therefore fail.  Columns of
    these four names in the table are replaced.
    """
    m = F.col("measures")
    failed = (m["n_words"] < 50) | (m["n_repeat_words"] * 100 > m["n_words"] * 50)
    return (text_measures(docs, text_col)
            .withColumns({"base_failed": failed, "broken": broken_rules(m, rules)})
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0)))
