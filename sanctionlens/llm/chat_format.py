"""Chat transcripts from conversation logs.

A conversation log holds events: ``message`` opens a message, ``delta`` adds
streamed text to the newest message, ``edit`` replaces its text, and
``regenerate`` discards it so that the following deltas write it anew.  The log
is folded into final messages, and these are rendered as one training text in
segments that say whether the model is trained on them.

Roles are percent-encoded and control strings inside texts are escaped, so the
rendered text can always be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escape_controls(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|`` wherever they open a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_controls(text: Column) -> Column:
    """Undo ``escape_controls``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """Reduce a log to ``conv_id, message, role, text``, one row per final message.

    ``events`` needs ``conv_id, seq, kind, role, text``.  Events are taken in the
    order of ``seq`` (null first; ties by kind, role and text, so repeated rows
    and reruns give the same result).  Null text counts as empty.  Text that
    arrives before any ``message`` event forms a message of its own, numbered 0.
    An empty log gives an empty table.
    """
    log = Window.partitionBy("conv_id").orderBy("seq", F.desc("kind"), "role", "text")
    so_far = log.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    message = Window.partitionBy("conv_id", "message")
    starts = F.col("kind") == "message"
    rewrites = F.col("kind").isin("message", "edit", "regenerate")
    numbered = events.select("conv_id", "seq", "kind", "role", "text").select(
        "conv_id",
        "role",
        F.coalesce("text", F.lit("")).alias("text"),
        F.row_number().over(log).alias("place"),
        F.coalesce(F.sum(starts.cast("int")).over(so_far), F.lit(0)).alias("message"),
        F.coalesce(F.sum(rewrites.cast("int")).over(so_far), F.lit(0)).alias("version"),
    )
    # Everything below is keyed by conversation too, so the log is shuffled once.
    current = numbered.select(
        "conv_id",
        "message",
        "place",
        "text",
        "version",
        F.first("role").over(message.orderBy("place")).alias("role"),
        F.max("version").over(message).alias("last_version"),
    ).where("version = last_version")
    pieces = F.array_sort(F.collect_list(F.struct("place", "text")))
    return current.groupBy("conv_id", "message").agg(
        F.first("role").alias("role"), F.array_join(pieces.getField("text"), "").alias("text")
    )


def render_chats(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render each conversation as ``conv_id, segments``.

    ``segments`` is an array of ``text, loss``; the texts joined together are the
    training text, and ``loss`` marks those the model learns to write: the texts
    of ``trained_role``.  A null role is written as an empty one.
    """
    turns = F.array_sort(F.collect_list(F.struct("message", "role", "text")))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def turn(m: Column) -> Column:
        role = F.coalesce(m["role"], F.lit(""))
        return F.array(
            segment(F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n")), F.lit(False)),
            segment(escape_controls(m["text"]), role == trained_role),
            segment(F.lit(TURN_END), F.lit(False)),
        )

    return messages.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id", F.flatten(F.transform("turns", turn)).alias("segments")
    )


def joined_text(segments: Column) -> Column:
    """The whole training text of a rendered chat."""
    return F.array_join(segments.getField("text"), "")


def trained_text(segments: Column) -> Column:
    """The original texts under the loss mask, one after the other."""
    under_loss = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(under_loss, lambda s: unescape_controls(s["text"])), "")


def read_turns(text: Column) -> Column:
    """Read a training text back into an array of ``role, text``."""
    chunks = F.split(text, r"<\|im_end\|>\n")
    # The text ends with an end mark, so the last chunk is empty.
    chunks = F.slice(chunks, F.lit(1), F.size(chunks) - 1)

    def turn(chunk: Column) -> Column:
        head = F.substring_index(chunk, "\n", 1)
        return F.struct(
            F.url_decode(F.substr(head, F.lit(len(TURN_START) + 1))).alias("role"),
            unescape_controls(F.substr(chunk, F.length(head) + 2)).alias("text"),
        )

    return F.transform(chunks, turn)


def chat_digests(chats: DataFrame) -> DataFrame:
    """Read rendered chats back and return counts and digests of what they hold.

    Columns: ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``.
    """
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        chats.select("conv_id", joined_text(F.col("segments")).alias("formatted"), trained_text(F.col("segments")).alias("loss"))
        .select("conv_id", "formatted", "loss", turns.alias("turns"))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Render a table of finished messages (``conv_id, turn, role, text``), each row one message."""
    events = conversations.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text")
    return render_chats(fold_events(events))
