"""Quality rules: a table of thresholds compiled into one Spark projection.

A text is measured once (lengths, symbols, stop words, lines, repeated phrases)
and each rule compares one measure with its bounds. Everything is built from
Spark's own functions, so no row leaves the JVM.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.columns import let, words_of

SYMBOLS = r"[#*$%&|<>]"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "a", "in", "is", "it", "for", "was", "on", "are", "as", "this",
    "der", "die", "das", "und", "ist", "in", "den", "von", "zu", "mit", "sich", "des", "auf", "für", "im", "dem", "nicht", "ein", "eine",
    "le", "la", "les", "de", "des", "et", "est", "un", "une", "du", "en", "que", "qui", "dans", "pour", "par", "sur", "pas", "au", "avec",
    "el", "los", "las", "del", "y", "por", "con", "no", "una", "su", "para", "es", "al", "lo",
)


class Rule(NamedTuple):
    """A text passes when ``low <= measure <= high``; a missing bound does not bind."""

    name: str
    measure: str
    low: float | None
    high: float | None


RULES = (
    Rule("length", "n_words", 50, None),
    Rule("word_length", "mean_word_length", 2, 15),
    Rule("symbols", "symbols_per_word", None, 0.3),
    Rule("stop_words", "n_stop_words", 2, None),
    Rule("bullet_lines", "bullet_line_ratio", None, 0.9),
    Rule("ellipsis_lines", "ellipsis_line_ratio", None, 0.3),
    Rule("repeated_lines", "dup_line_ratio", None, 0.5),
    Rule("repeated_phrases", "repeat_word_ratio", None, 0.5),
)


def repeated_phrase_words(words: Column, size: int = 3) -> Column:
    """Words lying in a window of ``size`` words that the text holds more than once, first window included.

    Windows are compared by a 64-bit hash. Most texts repeat none and stop there. For the others,
    the repeated windows are put in the order of their positions and overlaps are counted once.
    """

    def covered(positions: Column) -> Column:
        gaps = F.transform(
            positions, lambda p, i: F.least(F.lit(size), F.coalesce(F.get(positions, i + 1), p + size) - p)
        )
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def count_sorted(windows: Column) -> Column:
        twice = F.filter(
            windows,
            lambda w, i: F.coalesce(w["h"] == F.get(windows, i - 1)["h"], F.lit(False))
            | F.coalesce(w["h"] == F.get(windows, i + 1)["h"], F.lit(False)),
        )
        return let(F.sort_array(F.transform(twice, lambda w: w["i"])), covered)

    def count(hashes: Column) -> Column:
        def among(repeated: Column) -> Column:
            windows = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
            # Looking each window up in a short list is cheaper than sorting all of them.
            few = F.filter(windows, lambda w: F.array_contains(repeated, w["h"]))
            return let(F.when(F.size(repeated) <= 32, few).otherwise(windows), lambda ws: let(F.sort_array(ws), count_sorted))

        in_order = let(F.sort_array(hashes), lambda s: F.filter(s, lambda h, i: F.coalesce(h == F.get(s, i + 1), F.lit(False))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(F.array_distinct(in_order), among)
        )

    def hashed(ws: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(ws) - size)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(ws, i + k) for k in range(size)]))

    return let(words, lambda ws: F.when(F.size(ws) <= size, F.lit(0)).otherwise(let(hashed(ws), count)))


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` as a struct column ``row`` and the measures of its text as a struct column ``m``.

    A null text counts as empty: zero words, zero of everything.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    split = df.select(
        F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"),
        body.alias("body"),
        words_of(body).alias("words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    n_words, n_lines = F.size("words"), F.size("lines")
    stops = F.array(*[F.lit(w) for w in dict.fromkeys(STOP_WORDS)])
    counted = split.select(
        "row",
        n_words.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (n_lines - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_phrase_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size(F.array_intersect("words", stops)).cast("long").alias("n_stop_words"),
        n_lines.cast("long").alias("n_lines"),
        F.size(F.filter("lines", lambda x: x.rlike(r"^[\x20\x09]*[-*•‣]"))).cast("long").alias("n_bullets"),
        F.size(F.filter("lines", lambda x: x.rlike(r"(\.\.\.|…)\s*$"))).cast("long").alias("n_ellipses"),
    )
    per_word, per_line = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    ratios = {
        "mean_word_length": F.col("word_chars") / per_word,
        "symbols_per_word": F.col("n_symbols") / per_word,
        "bullet_line_ratio": F.col("n_bullets") / per_line,
        "ellipsis_line_ratio": F.col("n_ellipses") / per_line,
        "dup_line_ratio": F.col("n_dup_lines") / per_line,
        "repeat_word_ratio": F.col("n_repeat_words") / per_word,
    }
    plain = [c for c in counted.columns if c != "row"]
    return counted.select("row", F.struct(*plain, *[v.alias(k) for k, v in ratios.items()]).alias("m"))


def failed_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """The names of the rules that the measures ``m`` break, as one array expression."""
    broken = []
    for rule in rules:
        value, bad = F.col(f"m.{rule.measure}"), F.lit(False)
        if rule.low is not None:
            bad = bad | (value < rule.low)
        if rule.high is not None:
            bad = bad | (value > rule.high)
        broken.append(F.when(bad, F.lit(rule.name)))
    return F.array_compact(F.array(*broken))


def keep_good(df: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``df`` whose text breaks no rule, with the columns of ``df``."""
    return measure(df, text).where(F.size(failed_rules(rules)) == 0).select("row.*")
