r"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are
context, and only its reply is trainable.

A turn is written ``### role: text</turn>`` and a newline.  The control
strings ``### `` and ``</turn>`` can't occur inside a text: a backslash is
put into them (``###\ `` and ``<\/turn>``), and one more where a text
already has such backslashes, so that removing one gives the text back.
All other text stays as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN = "### "
CLOSE = "</turn>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Break up the control strings inside a text."""
    return F.regexp_replace(F.regexp_replace(text, r"###(\\*) ", r"###\\$1 "), r"<(\\*)/turn>", r"<\\$1/turn>")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(F.regexp_replace(text, r"###\\(\\*) ", "###$1 "), r"<\\(\\*)/turn>", "<$1/turn>")


def chat_examples(turns: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One training example per assistant turn.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``.  Returns ``conv_id``,
    ``example`` (number of turns in it), ``text`` (the formatted turns up to
    and including the reply), ``loss_start`` and ``loss_length`` (the
    characters of ``text``, from 0, that are trained: the reply's text).

    Turns are ordered by number, null first; equal numbers by role and
    text, and repeated rows are repeated turns.  A null text or role is
    empty.  A conversation that doesn't end with an assistant turn has a
    last example with all its turns and nothing trained, so that no turn is
    lost.  Rows without ``conv_id`` form one conversation.  Other columns
    are ignored.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    body = escape(F.coalesce(F.col("text").cast("string"), F.lit("")))
    # ": " ends the role, so it is broken up inside one.
    head = F.concat(F.lit(OPEN), F.regexp_replace(escape(role), r":(\\*) ", r":\\$1 "), F.lit(": "))
    whole = (turns.select("conv_id", F.struct("turn", role.alias("role"), body.alias("body"), head.alias("head")).alias("part"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
             .withColumn("written", F.transform("parts", lambda p: F.concat(p.head, p.body, F.lit(CLOSE)))))
    n = F.size("parts")
    ends = F.filter(F.sequence(F.lit(1), n), lambda k: (F.element_at("parts", k).role == trained_role) | (k == n))
    last = F.element_at("parts", F.col("example"))
    trained = last.role == trained_role
    context = F.array_join(F.slice("written", F.lit(1), F.col("example") - 1), "")
    return (whole.withColumn("example", F.explode(ends))
            .select("conv_id", "example", F.concat(context, F.element_at("written", F.col("example"))).alias("text"),
                    (F.length(context) + F.length(last.head)).alias("loss_start"),
                    F.when(trained, F.length(last.body)).otherwise(0).alias("loss_length")))


def read_turns(text: Column) -> Column:
    """The ``(role, text)`` turns of a formatted text."""
    written = F.filter(F.split(text, CLOSE), lambda t: t != "")
    colon = r"^### ((?s:.*?)): (?s:.*)$"
    return F.transform(written, lambda t: F.struct(
        unescape(F.regexp_replace(F.regexp_extract(t, colon, 1), r":\\(\\*) ", ":$1 ")).alias("role"),
        unescape(F.regexp_extract(t, r"^### (?s:.*?): ((?s:.*))$", 1)).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Fingerprints of what the examples of each conversation hold.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, newline, text,
    newline per turn), ``loss_chars`` and ``loss_sha256`` (all trained text,
    in order) and ``formatted_chars`` (of all examples).  Use them to check
    that formatting kept every turn and trains every reply once.
    """
    loss = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_length")))
    per = (examples.select("conv_id", "example", "text", F.when(F.col("loss_length") > 0, loss).alias("loss"))
           .groupBy("conv_id").agg(F.max_by("text", "example").alias("whole"),
                                   F.sort_array(F.collect_list(F.when(F.col("loss").isNotNull(), F.struct("example", "loss")))).alias("losses"),
                                   F.sum(F.length("text")).alias("formatted_chars"))
           .withColumn("turns", read_turns(F.col("whole")))
           .withColumn("trained", F.array_join(F.col("losses.loss"), "")))
    read = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return per.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(read, 256).alias("turns_sha256"),
                      F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                      F.col("formatted_chars").cast("long").alias("formatted_chars"))
