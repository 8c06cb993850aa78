"""Chat conversations from messages that quote each other.

Mail-like messages repeat what they answer in lines marked with ">", one mark per level.  The
quoted lines are looked up among the earlier messages of the conversation, which tells what each
message answers.  Quotes found there are dropped; other lines that begin with ">", such as shell
redirections or sessions of an interpreter, are text and stay.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MARKS = r"^(?:\s*>)+"


def _normal(line: Column) -> Column:
    """A line without marks, case and spacing, in which quotes often differ from the original."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, MARKS, "")), r"\s+", " "))


def link_quotes(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", text: str = "text") -> DataFrame:
    """Per message with quotes (conv, turn): reply_to, the turn that it answers, and quoted, the hashes
    of its quoted lines that an earlier message wrote.

    That is the earlier message from which most of its quoted text comes, by the outermost quotes
    that are found at all, and the latest of several.  A quoted line counts for the latest earlier
    message that wrote it; messages whose quotes are found nowhere are left out.
    """
    lines = (messages.select(F.col(conversation).alias("conv"), F.col(turn).alias("turn"), F.explode(F.split(text, r"\r?\n")).alias("line"))
             .withColumn("level", F.regexp_count(F.regexp_extract("line", MARKS, 0), F.lit(">")))
             .withColumn("passage", _normal(F.col("line"))).where("passage != ''"))
    hashed = lines.select("conv", "turn", "level", F.xxhash64("passage").alias("passage"), F.length("passage").alias("size")).distinct()
    earlier = Window.partitionBy("conv", "passage").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    written = F.max(F.when(F.col("level") == 0, F.col("turn"))).over(earlier)
    found = hashed.withColumn("origin", written).where("level > 0 AND origin IS NOT NULL")
    origins = found.groupBy("conv", "turn", "level", "origin").agg(F.sum("size").alias("size"), F.collect_set("passage").alias("passages"))
    best = F.max_by("origin", F.struct(-F.col("level"), F.col("size"), F.col("origin")))
    return origins.groupBy("conv", "turn").agg(best.alias("reply_to"), F.flatten(F.collect_list("passages")).alias("quoted"))


def reply_ordered(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """All messages without the quotes that were found in earlier ones: conv_id, turn, role, reply_to, follows, text and chat.

    Sorted by conv_id, follows and turn, every message comes after the one it answers.  follows is
    the answered turn, or the message's own where it quotes nothing known.  chat is the text in a
    role's markers, ready to be joined.  A null text counts as empty and a null role as "user";
    messages without a conversation or turn answer nothing.
    """
    answers = link_quotes(messages, conversation, turn, text)
    lines = F.split(F.coalesce(F.col(text), F.lit("")), r"\r?\n")
    plain = messages.select(F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("user")).alias("role"), lines.alias("lines"))
    linked = plain.join(answers.withColumnRenamed("turn", "of_turn"), (F.col("conv_id") == F.col("conv")) & (F.col("turn") == F.col("of_turn")), "left")
    # an empty quoted line goes with the others
    known = lambda line: F.array_contains("quoted", F.xxhash64(_normal(line))) | (_normal(line) == "")
    own = F.when(F.col("quoted").isNull(), F.col("lines")).otherwise(F.filter("lines", lambda line: ~(line.rlike(MARKS) & known(line))))
    linked = linked.withColumn("text", F.trim(F.array_join(own, "\n")))
    chat = F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n<|end|>\n"))
    return linked.select("conv_id", "turn", "role", "reply_to", F.coalesce("reply_to", "turn").alias("follows"), "text", chat.alias("chat"))
