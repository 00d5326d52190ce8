"""Turn conversations into training examples, one for each assistant reply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Control strings start with "<|".  In texts, "<|" gets a backslash inside, and one more where
# backslashes are there already, so that texts never hold a control string and can be read back.
ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
ASSISTANT = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def chat_examples(conversations: DataFrame) -> DataFrame:
    """One example per assistant turn, with all turns before it as context.

    Returns conv_id, example (the reply's place among the turns, from 0),
    text, loss_start and loss_end: only the characters of ``text`` from
    loss_start up to loss_end, which are the escaped reply, are to be trained on.
    Where a conversation doesn't end with a reply, one more example holds all
    its turns and trains on nothing, so no turn is lost.

    Turns are ordered by ``turn``, then role and text; repeated rows are turns
    of their own.  A null role or text is an empty one.  Rows without a
    conv_id form one conversation.  Examples repeat their context, so the output of
    a conversation grows with the square of its length.
    """
    turns = (conversations
             .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
             .select("conv_id", F.transform("turns", lambda t: F.struct(
                 t["role"].alias("role"), F.concat(F.lit(ROLE), escaped(t["role"]), F.lit(TEXT)).alias("head"),
                 escaped(t["text"]).alias("body"))).alias("turns")))
    here = F.element_at("turns", F.col("example") + 1)
    whole = lambda t: F.concat(t["head"], t["body"], F.lit(END))
    before = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("example")), whole), "")
    start = F.length("context") + F.length("head")
    return (turns.withColumn("example", F.explode(F.sequence(F.lit(0), F.size("turns") - 1)))
            .where((here["role"] == ASSISTANT) | (F.col("example") == F.size("turns") - 1))
            .select("conv_id", "example", before.alias("context"), here["head"].alias("head"), here["body"].alias("body"),
                    (here["role"] == ASSISTANT).alias("reply"))
            .select("conv_id", "example", F.concat("context", "head", "body", F.lit(END)).alias("text"),
                    start.alias("loss_start"),
                    (start + F.when(F.col("reply"), F.length("body")).otherwise(0)).alias("loss_end")))


def turns_of(text: Column) -> Column:
    """Read the turns of an example back: an array of (role, text)."""
    parts = F.filter(F.split(text, r"<\|end\|>"), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        unescaped(F.substring_index(F.substring(part, len(ROLE) + 1, 2 ** 31 - 1), TEXT, 1)).alias("role"),
        unescaped(F.substring_index(part, TEXT, -1)).alias("text")))


def example_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say, read back from their texts: turns, and what is trained on."""
    loss = unescaped(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    turn = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return (examples.groupBy("conv_id")
            .agg(turns_of(F.max_by("text", "example")).alias("turns"),
                 F.sort_array(F.collect_list(F.struct("example", loss.alias("loss")))).alias("losses"),
                 F.sum(F.length("text")).alias("formatted_chars"))
            .withColumn("loss", F.array_join(F.transform("losses", lambda x: x["loss"]), ""))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", turn), ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    "formatted_chars"))
