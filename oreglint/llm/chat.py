"""Chat transcripts from event logs, as training text with a loss mask.

A log holds what a chat service records: pieces of a message as they are streamed,
edits and regenerations.  An event has a conversation, a message number, a sequence
number, a kind, a role and a text:

* ``delta`` adds its text to the message;
* ``edit`` replaces what the message held by its text;
* ``regenerate`` drops what the message held; its text, if any, starts the new one.

Messages are folded per conversation in order of sequence, then rendered as one
text.  Each turn is a start mark, the role, a line feed, the text and an end mark.
Control strings inside roles and texts are broken up by a backslash, which
``unescape`` takes out again.

Only DataFrame functions run.  Partial aggregates by message precede the one by
conversation; a conversation must fit in one row, as its formatted text does.

Null texts and roles count as empty, null kinds as ``delta``; nulls of sequence or
message numbers come first, ties are ordered by kind, role and text, and repeated events
count each time.  A message that only has an empty text is still a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that chat templates reserve; texts may hold them only broken up.
CONTROL = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def escape(text: Column) -> Column:
    """``text`` without control strings: backslashes are doubled, and one follows each control string's first character."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in CONTROL:
        text = F.replace(text, F.lit(mark), F.lit(f"{mark[0]}\\{mark[1:]}"))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_messages(events: DataFrame) -> DataFrame:
    """(conv_id, message, role, text): the final text of each message of a log."""
    kind = F.coalesce("kind", F.lit("delta"))
    text = F.coalesce("text", F.lit(""))
    entry = F.struct("seq", F.when(kind == "delta", 1).otherwise(0).alias("adds"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    log = F.sort_array(F.collect_list(entry))
    folded = F.aggregate(
        "log", F.struct(F.lit("").alias("role"), F.array().cast("array<string>").alias("parts")),
        lambda held, e: F.struct(
            e.role.alias("role"),
            F.when(e.adds == 1, F.concat(held.parts, F.array(e.text))).otherwise(F.array(e.text)).alias("parts")),
        lambda held: F.struct(held.role.alias("role"), F.array_join(held.parts, "").alias("text")))
    return (events.groupBy("conv_id", "message").agg(log.alias("log"))
            .select("conv_id", "message", folded.alias("final"))
            .select("conv_id", "message", "final.role", "final.text"))


def render(messages: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans): the training text and what of it bears loss.

    ``loss_spans`` lists (start, length) in code points of the assistant's texts.
    """
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\\n"))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    body = escape(F.col("text"))
    turn = F.struct("message", head.alias("head"), body.alias("body"), (F.col("role") == "assistant").alias("learn"),
                    (F.length(head)).alias("before"), F.length(body).alias("size"))
    tail = f"{END}\n"
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    spans = F.aggregate(
        "turns", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda held, t: F.struct(
            (held["at"] + t.before + t["size"] + len(tail)).alias("at"),
            F.when(t.learn, F.concat(held.spans, F.array(F.struct((held["at"] + t.before).alias("start"), t["size"].alias("length")))))
            .otherwise(held.spans).alias("spans")),
        lambda held: held.spans)
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t.body, F.lit(tail))), "")
    return turns.select("conv_id", text.alias("formatted"), spans.alias("loss_spans"))


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a formatted text."""
    marked = F.slice(F.split(formatted, r"<\|im_end\|>\n"), 1, F.size(F.split(formatted, r"<\|im_end\|>\n")) - 1)
    pattern = r"(?s)\A<\|im_start\|>((?:[^\\\n]|\\.)*+)\n(.*)\z"
    return F.transform(marked, lambda t: F.struct(unescape(F.regexp_extract(t, pattern, 1)).alias("role"),
                                                  unescape(F.regexp_extract(t, pattern, 2)).alias("text")))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, in order and unescaped."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s.start + 1, s["length"]))), "")
