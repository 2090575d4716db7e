"""Secrets in whole texts: known forms, and strings too random to be written by hand.

Known forms are matched by pattern.  Other long strings of letters and digits
pass a battery of randomness tests over the alphabet of their encoding:
chi-squared uniformity, runs about the middle of the alphabet, and serial
correlation.  Their common p-value is set against that of the string being an
ordinary name or word, which have few neighbouring characters that are rare in
prose.  The ratio of both is what a string is reported by, at a false-discovery
rate controlled per encoding and length over the whole corpus; strings that a
test clearly rejects are never reported.  All of it is built-in Spark expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F


class Known(NamedTuple):
    """A known form: ``group`` of each match must have ``least`` characters, else the match is dropped."""

    kind: str
    pattern: str
    group: int
    least: int


KNOWN = (
    Known("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
          2, 8),
    Known("access", r"(AKIA[A-Z0-9]+)", 1, 16),
    Known("hex", r"([0-9a-f]{32,})", 1, 32),
)
#: Strings of which a text must hold one, in any case, before assignments are looked for.
ASSIGN_HINTS = ("passw", "secret", "token", "apikey", "api_key")

RANDOM = "random"
#: A whole run of 20 or more characters of common encodings with a digit in it.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}"
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Encodings from the narrowest on: the strings they cover, their alphabet, and the share of
#: rare pairs in the numbers, names, words and paths that are written with it.
ENCODINGS = (
    ("^[0-9a-f]+$", DIGITS + "abcdef", 0.15),
    ("^[0-9A-F]+$", DIGITS + "ABCDEF", 0.15),
    ("^[A-Z2-7]+$", UPPER + "234567", 0.25),
    ("^[a-z2-7]+$", LOWER + "234567", 0.25),
    ("^[0-9a-z]+$", DIGITS + LOWER, 0.25),
    ("^[0-9A-Z]+$", DIGITS + UPPER, 0.25),
    ("^[0-9A-Za-z]+$", UPPER + LOWER + DIGITS, 0.3),
    ("", UPPER + LOWER + DIGITS + "+/-_", 0.2),
)
#: Letters, each with those that often follow it: nine tenths of all pairs in prose and in program text.
FOLLOWERS = (
    "abcdeilmnprstuy beloy caehiklot daeiost eacdefhilmnopqrstux faior gae haehinorst iacdefglmnorst ke laefilostuy "
    "maeiop nabcdeghilnoprst ocdfilmnoprstu paelorty qu raehinorstu sacehiopstu taehiorstuyz uaelmnprstx vaei wahi "
    "ypt zu").split()
#: The place before a pair that is common in names and words: digits, a separator, or frequent letters.
COMMON_PAIR = ("(?=[0-9]{2}|[+/_-].|.[+/_-]|(?![a-z][A-Z])(?i:" + "|".join(f"{x[0]}[{x[1:]}]" for x in FOLLOWERS) + "))")
RANDOMNESS_LEVEL = 0.001
FALSE_DISCOVERIES = 0.01
#: Strings are compared with others of their encoding and length: 20 to 31 characters, 32 to 47, and so on.
LENGTH_BANDS = (20, 32, 48, 80)
BINS = 600

SPAN = "array<struct<start:bigint,kind_order:int,kind:string,end:bigint,value:string>>"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def matches(text: Column, pattern: str, kind: str, order: int) -> Column:
    """All matches of ``pattern`` in ``text`` with their offsets in code points."""
    gaps_and_matches = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                                    F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPAN).alias("out"))

    def step(acc: Column, x: Column) -> Column:
        begin = acc["at"] + F.length(x["gap"])
        end = begin + F.length(x["hit"])
        span = F.struct(begin.alias("start"), F.lit(order).alias("kind_order"), F.lit(kind).alias("kind"),
                        end.alias("end"), x["hit"].alias("value"))
        return F.struct(end.alias("at"), F.concat(acc["out"], F.array(span)).alias("out"))

    # The last gap has no match after it.
    return F.aggregate(F.filter(gaps_and_matches, lambda x: x["hit"].isNotNull()), start, step, lambda acc: acc["out"])


def none() -> Column:
    return F.array().cast(SPAN)


def known_secrets(text: Column) -> Column:
    """Spans of all known forms, by start and then by kind as listed."""
    found = []
    for order, known in enumerate(KNOWN):
        spans = long_enough(matches(text, known.pattern, known.kind, order), known)
        found.append(F.when(may_hold(text, known.kind), spans).otherwise(none()))
    return F.sort_array(F.concat(*found))


def may_hold(text: Column, kind: str) -> Column:
    """A cheap test that every text with a match passes."""
    if kind == "assign":
        return F.exists(F.array(F.lower(text)), lambda low: reduce(or_, (low.contains(h) for h in ASSIGN_HINTS)))
    return text.contains("AKIA") if kind == "access" else text.rlike("[0-9a-f]{32}")


def long_enough(spans: Column, known: Known) -> Column:
    return F.filter(spans, lambda s: F.length(F.regexp_extract(s["value"], known.pattern, known.group)) >= known.least)


def tail(z: Column) -> Column:
    """The chance that a standard normal value exceeds ``z`` (logistic form, good to 0.0002)."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(600.0))))


def encoding(value: Column) -> Column:
    """Struct of the narrowest encoding of a string: its place ``at`` in the list, ``alphabet`` and ``rare`` share."""
    return F.coalesce(*(F.when(value.rlike(p), F.struct(F.lit(i).alias("at"), F.lit(a).alias("alphabet"), F.lit(q).alias("rare")))
                        for i, (p, a, q) in enumerate(ENCODINGS)))


def battery(value: Column, known_as: Column) -> Column:
    """Struct of ``random``, the p-value of all tests together, and ``evidence`` that a string is no ordinary one.

    The evidence is the p-value of the ordinary reading divided by that of the
    random one, 1 at most.  It is never below the former, so it is a valid
    p-value itself: every deviation from randomness weakens the claim.
    ``known_as`` is the string's encoding.
    """
    def tests(a: Column) -> Column:
        size, n = F.length(a).cast("double"), F.length(value).cast("double")
        squares = F.aggregate(F.split(a, ""), F.lit(0.0), lambda acc, c: acc + F.pow(
            n - F.length(F.replace(value, c, F.lit(""))), F.lit(2.0)))
        uniform = (size / n * squares - n - (size - 1)) / F.sqrt(2 * (size - 1) * (1 - 1 / n))
        middle = (size - 1) / 2

        def pairs(x: Column) -> Column:
            zero = F.struct(F.lit(0.0).alias("runs"), F.lit(0.0).alias("product"), F.lit(None).cast("double").alias("last"))

            def step(acc: Column, v: Column) -> Column:
                here, last = v - middle, acc["last"]
                return F.struct((acc["runs"] + F.when(here * last < 0, 1.0).otherwise(0.0)).alias("runs"),
                                (acc["product"] + F.coalesce(here * last, F.lit(0.0))).alias("product"),
                                here.alias("last"))

            def score(acc: Column) -> Column:
                runs = (acc["runs"] - (n - 1) / 2) / F.sqrt((n - 1) / 4)
                serial = acc["product"] / ((size * size - 1) / 12 * F.sqrt(n - 1))
                return F.greatest(F.abs(runs), F.abs(serial), F.abs(uniform))

            return F.aggregate(x, zero, step, score)

        worst = _let(F.transform(F.split(value, ""), lambda c: (F.instr(a, c) - 1).cast("double")), pairs)
        # Three tests, each two-sided: the smallest p-value counts six-fold.
        return F.least(F.lit(1.0), 6 * tail(worst))

    pairs_in_all, share = F.length(value).cast("double") - 1, known_as["rare"]
    rare = pairs_in_all - F.regexp_count(value, F.lit(COMMON_PAIR))
    excess = (rare - 0.5 - share * pairs_in_all) / F.sqrt(share * (1 - share) * pairs_in_all)
    return _let(_let(known_as["alphabet"], tests), lambda p: F.struct(
        p.alias("random"), F.least(F.lit(1.0), tail(excess) / p).alias("evidence")))


def length_band(value: Column) -> Column:
    return F.coalesce(*(F.when(F.length(value) >= least, F.lit(i)) for i, least in reversed([*enumerate(LENGTH_BANDS)])))


def candidates(text: Column) -> Column:
    """Long strings with their group (encoding and length band) and p-values: array of (span, group, p)."""
    spans = matches(text, CANDIDATE, RANDOM, len(KNOWN))

    def test(s: Column) -> Column:
        return _let(encoding(s["value"]), lambda e: F.struct(
            s.alias("span"), (e["at"] * len(LENGTH_BANDS) + length_band(s["value"])).alias("group"),
            battery(s["value"], e).alias("p")))

    tested = F.transform(spans, test)
    return F.when(text.rlike("[0-9]") & text.rlike(CANDIDATE), tested)


def discovery_limits(docs: DataFrame, share: float = FALSE_DISCOVERIES) -> list[float]:
    """For each group of candidates, the largest ``evidence`` that still counts as a discovery.

    Benjamini-Hochberg over all candidates of the corpus, on a histogram of
    at most ``BINS`` steps per group; a step counts with its largest value.
    """
    step = F.least(F.floor(-20 * F.log10("c.p.evidence")), F.lit(BINS)).cast("int")
    counts = (docs.select(F.explode(candidates(F.col("text"))).alias("c"))
              .groupBy(F.col("c.group").alias("group"), step.alias("step")).count().collect())
    limits = []
    for group in range(len(ENCODINGS) * len(LENGTH_BANDS)):
        own = sorted(((r["step"], r["count"]) for r in counts if r["group"] == group), reverse=True)
        total, below, limit = sum(n for _, n in own), 0, 0.0
        for at, n in own:
            below += n
            largest = 10 ** (-at / 20)
            if largest <= share * below / total:
                limit = largest
        limits.append(limit)
    return limits


def find_secrets(docs: DataFrame, share: float = FALSE_DISCOVERIES, name: str = "secrets") -> DataFrame:
    """``docs`` with a column ``name``: spans (start, kind_order, kind, end, value) in order.

    Offsets are code points, ends exclusive.  Known forms come from patterns;
    spans of kind ``random`` touch none of them.  A null or empty text has no
    secrets.  All columns and rows stay as they are; a column called
    ``name`` is replaced.  The corpus is read twice: once to set the
    false-discovery limits.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    limits = F.array(*(F.lit(x) for x in discovery_limits(docs.select(text.alias("text")), share)))

    def with_random(known: Column) -> Column:
        fresh = F.filter(candidates(text), lambda c: (
            (c["p"]["random"] >= RANDOMNESS_LEVEL) & (c["p"]["evidence"] <= F.get(limits, c["group"]))
            & ~F.exists(known, lambda k: (k["start"] < c["span"]["end"]) & (c["span"]["start"] < k["end"]))))
        return F.sort_array(F.concat(known, F.coalesce(F.transform(fresh, lambda c: c["span"]), none())))

    return docs.withColumn(name, _let(known_secrets(text), with_random))


def redacted(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every span of ``secrets`` replaced by ``mark``."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        kept = F.substr(text, (acc["at"] + 1).cast("int"), F.greatest(s["start"] - acc["at"], F.lit(0)).cast("int"))
        shown = F.when(s["start"] >= acc["at"], F.concat(kept, F.lit(mark))).otherwise("")
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.concat(acc["out"], shown).alias("out"))

    cut = F.aggregate(secrets, start, step, lambda acc: F.concat(acc["out"], F.substr(text, (acc["at"] + 1).cast("int"))))
    return F.when(F.size(secrets) > 0, cut).otherwise(text)
