"""Keep or reject texts by a table of quality rules, in one Spark projection.

Every rule bounds one ratio of a text: how long its words are, how many of its
characters are symbols, capitals or exclamation marks, how many of its words
are stop words, how many of its lines repeat or are cut short. The table is
compiled to column expressions, so the texts never leave the JVM and nothing
is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelcluster.llm.words import WORD_PATTERN
from kernelcluster.sources.tables import read_table

SYMBOLS = "[#*$%&|<>]+"
SPACES = "[\\x20\\x09-\\x0D]+"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# Common words of English, German, French and Spanish prose.
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "is", "in", "for", "a",
    "der", "die", "das", "und", "ist", "von", "zu", "den", "mit", "ein", "eine", "nicht",
    "le", "la", "les", "de", "des", "et", "un", "une", "est", "que", "en", "du",
    "el", "los", "las", "y", "por", "con", "no", "se", "es", "su", "para", "al",
)


class Rule(NamedTuple):
    """``part`` of a text must be between ``least`` and ``most`` times its ``whole``; both name measures."""

    name: str
    part: str
    whole: str
    least: float
    most: float


RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 15.0),
    Rule("symbols", "n_symbols", "n_words", 0.0, 0.1),
    Rule("exclamations", "n_exclamations", "n_words", 0.0, 0.2),
    Rule("capitals", "n_capitals", "word_chars", 0.0, 0.3),
    Rule("stop_words", "n_stop_words", "n_words", 0.02, 1.0),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.0, 0.5),
    Rule("cut_lines", "n_cut_lines", "n_lines", 0.0, 0.3),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it occurs."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _without(text: Column, pattern: str) -> Column:
    """Length of the text in code points once every match is taken out."""
    return F.char_length(F.regexp_replace(text, pattern, ""))


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def _repeated(words: Column) -> Column:
    """Number of words in windows of three words that occur at least twice."""
    # Equal windows are neighbours once sorted.
    windows = F.when(F.size(words) > 2, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at"))))

    def again(ordered: Column) -> Column:
        def twin(x, i):
            return x["hash"].eqNullSafe(F.get(ordered, i - 1)["hash"]) | x["hash"].eqNullSafe(F.get(ordered, i + 1)["hash"])

        return F.sort_array(F.transform(F.filter(ordered, twin), lambda x: x["at"]))

    def covered(places: Column) -> Column:
        own = F.transform(places, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - x, F.lit(3))))
        return F.aggregate(own, F.lit(0).cast("long"), lambda total, n: total + n)

    return F.coalesce(_let(_let(F.sort_array(windows), again), covered), F.lit(0).cast("long"))


def _measures(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _let(text, lambda t: _let(_words(t), lambda words: _let(lines, lambda full: F.struct(*(
        value.cast("long").alias(name) for name, value in {
            "n_words": F.size(words),
            "word_chars": _without(t, SPACES),
            "n_symbols": F.char_length(t) - _without(t, SYMBOLS),
            "n_dup_lines": F.size(full) - F.size(F.array_distinct(full)),
            "n_repeat_words": _repeated(words),
            "n_lines": F.size(full),
            "n_exclamations": F.char_length(t) - _without(t, "!+"),
            "n_capitals": F.char_length(t) - _without(t, "\\p{Lu}+"),
            "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))),
            "n_cut_lines": F.size(F.filter(full, lambda line: F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…"))),
        }.items())))))


def judge_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measure every text and apply ``rules``.

    Returns one row per input row: ``key``, the measures as long,
    ``base_failed`` (fewer than 50 words, or more than half of them in
    repeated three-word windows), ``failed_rules`` (names, in the order of the
    table) and ``kept`` (neither). A null text has no words. Rows without a
    key are judged like any other. Other columns of ``docs`` are ignored.
    """
    def verdict(m: Column) -> Column:
        outside = [
            F.when((m[r.part] < r.least * m[r.whole]) | (m[r.part] > r.most * m[r.whole]), F.lit(r.name)) for r in rules]
        failed = F.array_compact(F.array(*outside)) if outside else F.array().cast("array<string>")
        base = (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED_PERCENT * m["n_words"])
        return F.struct(m.alias("m"), base.alias("base_failed"), failed.alias("failed_rules"))

    judged = docs.select(F.col(key), _let(_measures(F.coalesce(F.col(text), F.lit(""))), verdict).alias("_judged"))
    return judged.select(
        key, "_judged.m.*", "_judged.base_failed", "_judged.failed_rules",
        (~F.col("_judged.base_failed") & (F.size("_judged.failed_rules") == 0)).alias("kept"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge_texts(read_table(spark, tables_dir, "documents"))
