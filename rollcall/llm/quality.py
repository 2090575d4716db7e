"""Quality rules for documents, compiled into one Spark projection.

Every measure is a built-in expression over the text and every rule is a row
of a table (measure, lowest and highest allowed value), so the rules run as
one projection without a shuffle and without user functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

SEPARATORS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

#: Languages that have stop words below.
STOP_WORD_LANGS = ("en", "de", "fr", "es")
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on that the this to was with "
    "auf das dem den der des die ein eine einen für ich im ist mit nicht und von zu "
    "au dans de des du elle en est et il la le les ne pas pour que qui sur un une "
    "al con del el es las los no para por se su una y").split()


class Rule(NamedTuple):
    """Texts of at least ``min_words`` whose ``measure`` is outside ``low`` to ``high`` are rejected.

    With ``langs``, only texts in these languages are.
    """

    name: str
    measure: str
    low: float | None = None
    high: float | None = None
    min_words: int = 0
    langs: tuple[str, ...] = ()


#: Ratios over a handful of words say little, so those rules wait for longer texts.
RULES = (
    Rule("too_few_words", "n_words", low=10),
    Rule("repeated_passages", "repeat_word_ratio", high=0.20),
    Rule("word_length", "mean_word_length", low=2, high=15, min_words=20),
    Rule("symbols", "symbols_per_word", high=0.10, min_words=10),
    Rule("repeated_lines", "dup_line_ratio", high=0.35, min_words=20),
    Rule("shouting", "upper_ratio", high=0.50, min_words=20),
    Rule("stop_words", "stop_word_ratio", low=0.02, min_words=50, langs=STOP_WORD_LANGS),
)


def _with(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once and only when the result is asked for."""
    return F.transform(F.array(value), body)[0]


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def repeated_words(words: Column, n_words: Column) -> Column:
    """Words inside windows of five words that occur at least twice in ``words``."""
    at = F.sequence(F.lit(0), n_words - WINDOW_WORDS)

    def covered(windows: Column) -> Column:
        keyed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            twice = F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]))
            return F.sort_array(F.transform(twice, lambda x: x["i"]))

        first = F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).cast("long").alias("total"))
        return F.aggregate(
            _with(keyed, starts), first,
            lambda acc, i: F.struct(i.alias("last"),
                                    (acc["total"] + F.least(F.lit(WINDOW_WORDS), i - acc["last"])).alias("total")),
            lambda acc: acc["total"])

    def count(hashes: Column) -> Column:
        windows = F.transform(at, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW_WORDS))))
        return _with(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long"))
                     .otherwise(covered(w)))

    return F.when(n_words <= WINDOW_WORDS, F.lit(0).cast("long")).otherwise(
        _with(F.transform(words, lambda w: F.xxhash64(w)), count))


def measures(text: Column) -> Column:
    """All measures of a text as one struct, each part computed once."""
    trimmed = F.btrim(text, F.lit(SEPARATORS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SEPARATORS)) != "")

    def counts(w: Column) -> Column:
        n = F.size(w)
        return F.struct(
            n.cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
            _with(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("d"))).alias("lines"),
            repeated_words(w, n).alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).alias("n_stop_words"),
            F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).alias("n_upper"))

    def ratios(m: Column) -> Column:
        n_lines, n_dup = m["lines"]["n"], m["lines"]["n"] - m["lines"]["d"]
        return F.struct(
            m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
            n_dup.cast("long").alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"),
            _ratio(m["word_chars"], m["n_words"]).alias("mean_word_length"),
            _ratio(m["n_symbols"], m["n_words"]).alias("symbols_per_word"),
            _ratio(n_dup, n_lines).alias("dup_line_ratio"),
            _ratio(m["n_repeat_words"], m["n_words"]).alias("repeat_word_ratio"),
            _ratio(m["n_stop_words"], m["n_words"]).alias("stop_word_ratio"),
            _ratio(m["n_upper"], m["word_chars"]).alias("upper_ratio"))

    return _with(_with(words, counts), ratios)


def failed_rules(measured: Column, lang: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The names of the rules that a struct of measures breaks in a text of language ``lang``, as an array."""
    broken = []
    for rule in rules:
        value, outside = measured[rule.measure], F.lit(False)
        if rule.low is not None:
            outside = outside | (value < rule.low)
        if rule.high is not None:
            outside = outside | (value > rule.high)
        if rule.langs:
            outside = outside & F.lower(F.substring_index(lang, "-", 1)).isin(*rule.langs)
        broken.append(F.when(outside & (measured["n_words"] >= rule.min_words), F.lit(rule.name)))
    return F.array_compact(F.array(*broken))


def verdict(text: Column, lang: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Struct of ``measures`` and ``failed_rules`` of a text; it is kept when no rule failed.

    Words are runs without ASCII white space.  A null or empty text has no
    words, and ratios over nothing are 0.  Rules for certain languages pass
    texts whose ``lang`` is another one or null.  The verdict is one expression, so a
    filter on it computes the measures once and not once per rule.
    """
    return _with(measures(F.coalesce(text.cast("string"), F.lit(""))),
                 lambda m: F.struct(m.alias("measures"), failed_rules(m, lang, rules).alias("failed_rules")))


def kept(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text breaks no rule, all columns as they are.

    Every row is judged by its own text and ``lang``, if there is such a column;
    repeated rows and null ids are as good as any.
    """
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    return docs.where(F.size(verdict(F.col("text"), lang, rules)["failed_rules"]) == 0)
