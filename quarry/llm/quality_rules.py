"""Rule-based quality filter: a threshold table compiled into one Spark projection.

Text statistics are plain column expressions, each row of ``THRESHOLDS`` bounds a
ratio of them, and all bounds become one Boolean column.  Nothing is shuffled and no
user function runs, so a document of any group or source costs only its own length.

Empty and NULL texts have no words; they fail the length rule and are rejected.
Repeated rows are judged alike, each on its own text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import SPACE, let, words_of
from quarry.sources.tables import read_table

#: Frequent short words of English, French, German and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "for", "on", "with",
    "le", "la", "les", "de", "des", "et", "en", "un", "une", "que",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ein", "ist",
    "el", "los", "las", "del", "y", "se", "por", "con", "una", "no",
]


class Threshold(NamedTuple):
    """Keep a document while ``low <= numerator / denominator <= high``."""

    name: str
    numerator: str
    denominator: str | None
    low: float | None
    high: float | None


#: The rules that every document has to meet, whatever else is configured.
BASE_THRESHOLDS = [
    Threshold("length", "n_words", None, 50, None),
    Threshold("repeated_words", "n_repeat_words", "n_words", None, 0.5),
]

#: Further rules on letters, symbols, stop words and lines.
THRESHOLDS = [
    Threshold("word_length", "word_chars", "n_words", 2, 20),
    Threshold("symbols", "n_symbols", "n_words", None, 0.2),
    Threshold("stop_words", "n_stop_words", "n_words", 0.02, None),
    Threshold("repeated_lines", "n_dup_lines", "n_lines", None, 0.5),
]


def _repeated_window_words(words: Column) -> Column:
    """Words inside 3-word windows that occur at least twice in the text.

    Windows are compared by a 64-bit hash.  Sorting (hash, position) pairs puts equal
    windows side by side; the positions of equal neighbours, in order, cover three words
    each, less what the next one covers again.
    """
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(
            F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"),
            i.alias("i")))

    def repeated(pairs: Column) -> Column:
        """Positions of all windows that equal a neighbour in the sorted ``pairs``."""
        twins = F.transform(pairs, lambda p, k: F.when(
            p["h"] == F.get(pairs, k + 1)["h"], F.array(p["i"], F.get(pairs, k + 1)["i"])))
        return F.sort_array(F.array_distinct(F.flatten(F.filter(twins, lambda t: t.isNotNull()))))

    covered = let(let(F.sort_array(windows), repeated), lambda at: F.aggregate(
        F.transform(at, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - i, F.lit(3)))),
        F.lit(0), lambda total, n: total + n))
    return F.when(F.size(words) >= 4, covered).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Counts of one text as a struct of longs; NULL counts as the empty text."""
    text = F.coalesce(text, F.lit(""))

    def lines(with_words: Column) -> Column:
        return F.struct(F.size(with_words).alias("all"),
                        F.size(F.array_distinct(with_words)).alias("distinct"))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            _repeated_window_words(words).cast("long").alias("n_repeat_words"),
            let(F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]")), lines).alias("lines"))

    return let(let(words_of(text), counts), lambda c: F.struct(
        *[c[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_stop_words", "n_repeat_words")],
        c["lines"]["all"].cast("long").alias("n_lines"),
        (c["lines"]["all"] - c["lines"]["distinct"]).cast("long").alias("n_dup_lines")))


def compile_thresholds(statistics: Column, table: list[Threshold]) -> Column:
    """One Boolean column that is true when every rule of ``table`` holds.

    Bounds are compared as products, so an empty denominator meets every rule.
    """
    verdict = F.lit(True)
    for rule in table:
        top = statistics[rule.numerator]
        bottom = statistics[rule.denominator] if rule.denominator else F.lit(1)
        if rule.low is not None:
            verdict = verdict & (top >= F.lit(rule.low) * bottom)
        if rule.high is not None:
            verdict = verdict & (top <= F.lit(rule.high) * bottom)
    return verdict


def judge_quality(documents: DataFrame, text: str = "text", base: list[Threshold] | None = None,
                  extra: list[Threshold] | None = None, column: str = "quality") -> DataFrame:
    """Add a struct ``column`` with the text's statistics, ``base_failed`` and ``kept``.

    An existing column of that name is replaced; all others pass through unchanged.
    """
    base = BASE_THRESHOLDS if base is None else base
    extra = THRESHOLDS if extra is None else extra

    def judged(s: Column) -> Column:
        fields = ["n_words", "word_chars", "n_symbols", "n_stop_words", "n_lines", "n_dup_lines", "n_repeat_words"]
        passes = compile_thresholds(s, base)
        return F.struct(*[s[f].alias(f) for f in fields], (~passes).alias("base_failed"),
                        (passes & compile_thresholds(s, extra)).alias("kept"))

    return documents.withColumn(column, let(text_statistics(F.col(text)), judged))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every document."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return judge_quality(documents).select("doc_id", "quality.*")


def keep_good_documents(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Pipeline stage: the documents that meet every quality rule, unchanged."""
    judged = judge_quality(documents, column="__quality")
    return judged.where("__quality.kept").drop("__quality")
