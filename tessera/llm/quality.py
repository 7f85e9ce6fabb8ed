"""Quality rules: a table of thresholds compiled into one projection.

Each rule bounds one ratio of a text. The whole table becomes plain column
expressions of a single ``select``, so a document is judged where it is
scanned, without a shuffle and without user functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import let, words

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "with", "as", "on", "be", "by",
              "der", "die", "das", "und", "ein", "eine", "ist", "von", "zu", "den", "mit", "für", "auf", "sich", "des",
              "le", "la", "les", "des", "et", "un", "une", "est", "que", "pour", "dans", "du", "au", "de",
              "el", "los", "las", "y", "en", "una", "es", "por", "del", "con", "se", "no"]

#: (rule, smallest allowed value, largest allowed value) of the ratios that :func:`ratios` defines.
THRESHOLDS = [
    ("word_length", 2.0, 12.0),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.02, None),
    ("duplicate_line_share", None, 0.3),
    ("bullet_line_share", None, 0.9),
    ("ellipsis_line_share", None, 0.3),
]

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5


def repeated_window_words(tokens: Column, width: int = WINDOW) -> Column:
    """Words lying in a window of ``width`` words that occurs at least twice (its first place included).

    Windows are compared by 64-bit hash within the text. Most texts have no
    repeated window, which the size of the distinct set shows at once; only
    the others sort their windows.
    """
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(placed, lambda p: let(
            F.sort_array(F.transform(
                F.filter(p, lambda x, j: (x["h"] == F.get(p, j - 1)["h"]) | (x["h"] == F.get(p, j + 1)["h"])),
                lambda x: x["i"])),
            lambda at: F.aggregate(
                F.transform(at, lambda i, j: F.coalesce(F.least(F.get(at, j + 1) - i, F.lit(width)), F.lit(width))),
                F.lit(0).cast("long"), lambda total, n: total + n)))

    def count(w: Column) -> Column:
        starts = F.slice(w, F.lit(1), F.size(w) - (width - 1))
        hashes = F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, width)]))
        return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long"))
                   .otherwise(covered(h)))

    return let(tokens, lambda w: F.when(F.size(w) <= width, F.lit(0).cast("long")).otherwise(count(w)))


def measures(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules are built on; a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.withColumns({
        "word_list": words(text),
        "line_list": F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long"),
    })
    lines = F.col("line_list")
    return counted.withColumns({
        "n_words": F.size("word_list").cast("long"),
        "word_chars": F.length(F.array_join("word_list", "")).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_bullets": F.size(F.filter(lines, lambda x: x.rlike(r"^[\x20\x09]*[-*•]"))).cast("long"),
        "n_ellipses": F.size(F.filter(lines, lambda x: x.rlike(r"(\.\.\.|…)[\x20\x09-\x0D]*$"))).cast("long"),
        "n_stop_words": F.size(F.filter("word_list", lambda x: F.lower(x).isin(STOP_WORDS))).cast("long"),
        "n_repeat_words": repeated_window_words(F.col("word_list")),
    }).drop("word_list", "line_list")


def ratios() -> dict[str, Column]:
    """The ratio each rule bounds; null where a text has no words."""
    per_word = lambda name: F.try_divide(F.col(name).cast("double"), F.col("n_words"))
    per_line = lambda name: F.try_divide(F.col(name).cast("double"), F.col("n_lines"))
    return {"word_length": per_word("word_chars"), "symbols_per_word": per_word("n_symbols"),
            "stop_word_share": per_word("n_stop_words"), "duplicate_line_share": per_line("n_dup_lines"),
            "bullet_line_share": per_line("n_bullets"), "ellipsis_line_share": per_line("n_ellipses")}


def judge(docs: DataFrame, thresholds: list[tuple] = THRESHOLDS) -> DataFrame:
    """Documents with their measures, ``base_failed``, ``broken_rules`` and ``kept``.

    A text fails the base rule when it has fewer than ten words or more than
    a fifth of them lie in repeated five-word windows. ``broken_rules`` lists
    the broken rows of ``thresholds`` by name. A text without words breaks
    only the base rule. Input columns named like a measure are replaced.
    """
    value = ratios()
    broken = [F.when(reduce(lambda a, b: a | b, [c for c in (
        value[name] < low if low is not None else None, value[name] > high if high is not None else None)
        if c is not None]), F.lit(name)) for name, low, high in thresholds]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (measures(docs).withColumns({"base_failed": failed, "broken_rules": F.array_compact(F.array(*broken))})
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)))
