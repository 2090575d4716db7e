"""Chat logs folded into final messages and rendered as training text.

A log holds one event per row.  ``message`` starts a message with a text,
``delta`` appends to it, ``edit`` replaces it, and ``regenerate`` drops it for
an answer that starts anew.  Conversations are rendered with control strings
around every turn; the same strings inside a text are escaped, so that a
rendered conversation can always be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

OPEN, CLOSE = "<s>", "</s>\n"
#: Control strings of common chat templates: <s> </s> [INST] [/INST] <<SYS>> <</SYS>> and <|...
CONTROL = r"/?s>|/?INST\]|</?SYS>>|\|"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """``text`` with a backslash inside every control string (one more where some are)."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROL})", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({CONTROL})", "$1$2$3")


def role_written(role: Column) -> Column:
    """A role on one line: line breaks and percent signs become codes."""
    return escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def role_read(role: Column) -> Column:
    return F.replace(F.replace(unescaped(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def fold_log(events: DataFrame) -> DataFrame:
    """The final messages of a log of ``conv_id, turn, seq, event, role, text``.

    Returns ``conv_id``, ``turn``, ``copy``, ``role`` and ``text``.  Events act
    in the order of ``seq`` on the message of their ``turn``; a second
    ``message`` for a turn is a message of its own (``copy`` 2), so repeated
    rows stay.  Events of equal ``seq`` go by event, role and text.  A null
    text, role or event counts as empty, empty and ``message``; null ids form
    one conversation.  Events before the first ``message`` of a turn start one.
    """
    log = events.select(
        "conv_id", "turn", "seq", F.coalesce("event", F.lit("message")).alias("event"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    so_far = (Window.partitionBy("conv_id", "turn").orderBy("seq", "event", "role", "text")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    versions = (log.withColumn("copy", F.greatest(F.count_if(F.col("event") == "message").over(so_far), F.lit(1)))
                .withColumn("version", F.count_if(F.col("event") != "delta").over(so_far))
                .withColumn("place", F.count("*").over(so_far)))
    pieces = F.sort_array(F.collect_list(F.struct("version", "place", "text")))
    return (versions.groupBy("conv_id", "turn", "copy")
            .agg(pieces.alias("pieces"), F.max("version").alias("last"), F.min_by("role", "place").alias("role"))
            .select("conv_id", "turn", "copy", "role",
                    F.array_join(F.transform(F.filter("pieces", lambda p: p["version"] == F.col("last")),
                                             lambda p: p["text"]), "").alias("text")))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``turns``.

    ``turns`` gives for every turn its ``length`` in ``formatted`` and the part
    of it that a model learns from, ``loss_start`` to ``loss_end`` (code points
    from the start of the turn; empty for turns of other roles).
    """
    head = F.concat(F.lit(OPEN), role_written(F.col("role")), F.lit("\n"))
    rendered = messages.select(
        "conv_id", "turn", "copy", head.alias("head"), escaped(F.col("text")).alias("body"),
        (F.col("role") == LEARNED_ROLE).alias("learned"))
    turn = F.struct(
        "turn", "copy", F.concat("head", "body", F.lit(CLOSE)).alias("shown"), F.length("head").alias("loss_start"),
        (F.length("head") + F.when(F.col("learned"), F.length("body")).otherwise(0)).alias("loss_end"))
    grouped = rendered.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("all"))
    return grouped.select(
        "conv_id", F.array_join(F.transform("all", lambda t: t["shown"]), "").alias("formatted"),
        F.transform("all", lambda t: F.struct(F.length(t["shown"]).alias("length"), t["loss_start"].alias("loss_start"),
                                              t["loss_end"].alias("loss_end"))).alias("turns"))


def read_back(conversations: DataFrame) -> DataFrame:
    """Parse rendered conversations: ``messages`` (role, text) and the ``learned`` texts, in order."""
    shown = F.split("formatted", CLOSE)  # never inside a text: there it is escaped
    zipped = F.zip_with(F.slice(shown, 1, F.size(shown) - 1), F.col("turns"),
                        lambda s, t: F.struct(s.alias("shown"), t.alias("at")))

    def message(x: Column) -> Column:
        role = F.substring_index(x["shown"], "\n", 1)
        return F.struct(role_read(F.substr(role, F.lit(len(OPEN) + 1))).alias("role"),
                        unescaped(F.substr(x["shown"], F.length(role) + 2)).alias("text"))

    def learned(x: Column) -> Column:
        start, end = x["at"]["loss_start"], x["at"]["loss_end"]
        return unescaped(F.substr(x["shown"], start + 1, end - start))

    masked = F.filter(zipped, lambda x: x["at"]["loss_end"] > x["at"]["loss_start"])
    return conversations.select("conv_id", "formatted", F.transform(zipped, message).alias("messages"),
                                F.transform(masked, learned).alias("learned"))


def digests(conversations: DataFrame) -> DataFrame:
    """Counts and digests of ``conversations`` (``conv_id, turn, role, text``) after formatting.

    Everything is taken from the rendered text and its loss mask, so a fault
    in either shows.
    """
    log = conversations.select("conv_id", "turn", F.col("turn").alias("seq"), F.lit("message").alias("event"),
                               "role", "text")
    read = read_back(render(fold_log(log)))
    spoken = F.transform("messages", lambda m: F.concat(m["role"], F.lit("\n"), m["text"], F.lit("\n")))
    loss = F.array_join("learned", "")
    return read.select(
        "conv_id", F.size("messages").cast("long").alias("n_turns"),
        F.sha2(F.array_join(spoken, ""), 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
