"""Which app account belongs to which teacher, and who has two staff accounts."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rollcall.functions.text import is_valid_phone, strip_all_whitespace


def clear_best(counts: DataFrame, key: str, other: str) -> DataFrame:
    """The ``other`` with the highest ``n`` of every ``key``; none where two share it."""
    # On a tie the largest and the smallest of the best differ.
    best = counts.groupBy(key).agg(F.max(F.struct("n", other)).alias("_last"), F.min(F.struct(-F.col("n"), other)).alias("_first"))
    return best.where(F.col("_last")[other] == F.col("_first")[other]).select(key, F.col("_last")[other].alias(other))


def link_telegram_accounts(scans: DataFrame, teachers: DataFrame) -> DataFrame:
    """A proposed app account for every teacher without one.

    Teacher and sender must be each other's clear best: the sender sent more of
    the teacher's scans than any other, and more for this teacher than for any
    other.  A sender that some teacher already holds is not proposed, and the
    next best is not tried.
    """
    sent = scans.where("sender_telegram_id is not null").dropDuplicates(["scan_id"])
    counts = sent.groupBy("teacher_id", "sender_telegram_id").agg(F.count("*").alias("n"))
    taken = teachers.where("telegram_id is not null").select(F.col("telegram_id").alias("sender_telegram_id"))
    pair = ["teacher_id", "sender_telegram_id"]
    matched = (clear_best(counts, *pair).join(clear_best(counts, *reversed(pair)), pair)
               .join(taken, "sender_telegram_id", "left_anti").join(counts, pair))
    return (teachers.where("telegram_id is null").select(F.col("id").alias("teacher_id")).join(matched, "teacher_id", "left")
            .select("teacher_id", F.col("sender_telegram_id").alias("proposed_telegram_id"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("scans")))


@F.pandas_udf(StringType())
def bare_name(names: pd.Series) -> pd.Series:
    """Names in small letters without accents and white space."""
    def bare(name: str | None) -> str | None:
        return name and "".join(c for c in unicodedata.normalize("NFD", name.lower())
                                if unicodedata.category(c)[0] != "M" and not c.isspace())
    return names.map(bare)


def one_edit_apart(names: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of different ``name`` values that one inserted, removed or replaced character makes equal.

    Every name is looked up by what remains when one of its characters goes:
    names that differ in one place share the rest and the place, and a name
    with a character too many has the other one as its rest.  So only true
    pairs ever meet, whatever the number of names.
    """
    rest = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.struct(
        i.alias("place"), F.concat(F.substr("name", F.lit(1), i - 1), F.substr("name", i + 1)).alias("rest")))
    cut = names.select("name", F.inline(rest))
    left, right = cut.withColumnRenamed("name", "a"), cut.withColumnRenamed("name", "b")
    replaced = left.join(right, ["rest", "place"]).where("a < b").select("a", "b")
    added = left.join(names.select(F.col("name").alias("rest")), "rest").select("a", F.col("rest").alias("b"))
    return replaced.union(added).distinct()


def probable_double_accounts(teachers: DataFrame) -> DataFrame:
    """Pairs of accounts that share a phone or have nearly the same name.

    A leading +855 counts as 0.  Names differ in one character at most, case,
    accents and white space aside; an empty name resembles none.
    """
    phone = strip_all_whitespace("phone")
    people = teachers.select(F.col("id").alias("teacher_id"), bare_name("full_name").alias("name"),
                             F.when(is_valid_phone(phone), F.regexp_replace(phone, r"^\+855", "0")).alias("phone"))
    named = people.where("name != ''").select("teacher_id", "name")
    names = named.select("name").distinct()
    alike = one_edit_apart(names).union(names.select("name", "name")).toDF("name", "other_name")
    other = F.col("teacher_id").alias("other_id")
    by_name = named.join(alike, "name").join(named.select(other, F.col("name").alias("other_name")), "other_name")
    phones = people.where("phone is not null")
    by_phone = phones.join(phones.select(other, "phone"), "phone")
    found = [pairs.where("teacher_id != other_id").select(
                 F.least("teacher_id", "other_id").alias("teacher_id"), F.greatest("teacher_id", "other_id").alias("other_id"),
                 F.lit(same_phone).alias("same_phone")) for pairs, same_phone in ((by_name, False), (by_phone, True))]
    return found[0].union(found[1]).groupBy("teacher_id", "other_id").agg(
        F.bool_or("same_phone").alias("same_phone"), F.bool_or(~F.col("same_phone")).alias("similar_name"))
