"""Chat conversations as training examples with one trainable reply each.

Every assistant turn becomes an example of its own: all turns before it are
context, and only its reply is trained on. Turns after the last reply would
appear in no example, so they close a last one that trains on nothing.

A turn is written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>`` with a line break. Control strings inside texts, those of other
common templates included, get an invisible word joiner after their first
character, and one more where they have some already, so texts come back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|im_start|>", "<|im_end|>\n"
JOINER = "⁠"
# What follows the first character of <|im_start|>, <|im_end|>, <s>, </s>, [INST] and [/INST].
REST = r"(?=\|im_start\|>|\|im_end\|>|/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]{JOINER}*){REST}", f"$1{JOINER}")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]{JOINER}*){JOINER}{REST}", "$1")


def prefix_examples(turns: DataFrame) -> DataFrame:
    """Examples of all conversations: ``conv_id``, ``example``, ``text``, ``loss_start``, ``loss_chars``, ``last``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The trainable
    characters of ``text`` are ``loss_chars`` from ``loss_start`` on, from 0.
    Turns go by ``turn``, nulls first, then by role and text; repeated turns all
    stay. A null role or text is empty. Rows with a null ``conv_id`` form one
    conversation. An example holds its whole context, so the output of one
    conversation grows with the square of its turns.
    """
    role = F.url_encode(F.coalesce("role", F.lit("")))
    head = F.concat(F.lit(TURN), role, F.lit("\n"))
    body = escape(F.coalesce("text", F.lit("")))
    turn = F.struct(
        "turn", "role", F.coalesce("text", F.lit("")).alias("order"), head.alias("head"), body.alias("body"), (F.coalesce("role", F.lit("")) == "assistant").alias("reply")
    )
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    talks = talks.select(
        "conv_id", F.transform("turns", lambda t: F.struct(t.head.alias("head"), t.body.alias("body"), t.reply.alias("reply"))).alias("turns")
    )
    count = F.size("turns")
    targets = F.filter(F.sequence(F.lit(1), count), lambda i: F.element_at("turns", i).reply | (i == count))
    each = talks.select("conv_id", "turns", F.posexplode(targets).alias("example", "target"))
    before = F.array_join(F.transform(F.slice("turns", 1, F.col("target") - 1), lambda t: F.concat(t.head, t.body, F.lit(END))), "")
    own = F.element_at("turns", F.col("target"))
    each = each.select("conv_id", "example", (F.col("target") == count).alias("last"), before.alias("before"), own.alias("own"))
    return each.select(
        "conv_id",
        "example",
        F.concat("before", "own.head", "own.body", F.lit(END)).alias("text"),
        (F.length("before") + F.length("own.head")).alias("loss_start"),
        F.when(F.col("own.reply"), F.length("own.body")).otherwise(0).alias("loss_chars"),
        "last",
    )


def read_turns(text: Column) -> Column:
    """The turns of an example as an array of (role, text)."""
    written = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda t: t != "")
    return F.transform(
        written,
        lambda t: F.struct(
            F.url_decode(F.substring_index(F.substr(t, F.lit(len(TURN) + 1)), "\n", 1)).alias("role"),
            unescape(F.substr(t, F.locate("\n", t) + 1)).alias("text"),
        ),
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say, read back from their text alone."""
    turns = F.when(F.col("last"), read_turns(F.col("text")))
    loss = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_chars")))
    read = examples.select("conv_id", "example", turns.alias("turns"), loss.alias("loss"), F.length("text").cast("long").alias("chars"))
    whole = read.groupBy("conv_id").agg(
        F.max("turns").alias("turns"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))), lambda x: x.loss), "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return whole.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
