r"""Format conversations as training text, with a loss mask, and read them back.

A conversation becomes one string::

    ### user
    first question
    </turn>
    ### assistant
    first answer
    </part>
    more of the answer
    </turn>

Adjacent turns of one role share a header; ``</part>`` separates them. A
control string inside a text gets a backslash in front, and one that already
has backslashes gets one more, so every text comes back as it was.

The string is kept as segments with a flag that says whether the segment
counts for the loss: the texts of the assistant do, everything around them
does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER, PART, END = "### ", "\n</part>\n", "\n</turn>\n"
LEARNT_ROLE = "assistant"
_CONTROL = r"###|</part>|</turn>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"(\\*)({_CONTROL})", r"\\$1$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"\\(\\*(?:{_CONTROL}))", "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``segments``, an array of ``text`` and ``loss``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are sorted by number, then role, then text, so equal
    numbers and repeated rows have one defined order, and all of them stay. A
    null number comes first; a null role or text counts as empty; turns with a
    null ``conv_id`` form one conversation. Rows meet by conversation because
    the result holds each conversation in one value.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    sorted_ = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    # Runs of one role: where each starts, then its turns as a slice.
    starts = F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda i: (i == 1) | (F.get("turns", i - 1)["role"] != F.get("turns", F.greatest(i - 2, F.lit(0)))["role"]),
    )
    runs = F.transform(
        "starts",
        lambda start, k: F.slice(
            "turns", start, F.coalesce(F.get("starts", k + 1), F.size("turns") + 1) - start
        ),
    )

    def segment(text: Column, loss: Column | bool) -> Column:
        return F.struct(text.alias("text"), (F.lit(loss) if isinstance(loss, bool) else loss).alias("loss"))

    def run_segments(run: Column) -> Column:
        role = F.get(run, F.lit(0))["role"]
        header = F.concat(F.lit(HEADER), F.url_encode(role), F.lit("\n"))
        texts = F.transform(
            run,
            lambda t, i: F.array(
                segment(F.when(i == 0, header).otherwise(F.lit(PART)), False),
                segment(escaped(t["text"]), role == LEARNT_ROLE),
            ),
        )
        return F.concat(F.flatten(texts), F.array(segment(F.lit(END), False)))

    return (
        sorted_.withColumn("starts", starts)
        .withColumn("runs", runs)
        .select("conv_id", F.flatten(F.transform("runs", run_segments)).alias("segments"))
    )


def formatted(segments: Column | str = "segments") -> Column:
    """The training text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learnt(segments: Column | str = "segments") -> Column:
    """The text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def parse(text: Column) -> Column:
    """Turns (``role``, ``text``) of a formatted conversation."""
    blocks = F.filter(F.split(text, END), lambda b: b != "")

    def turns(block: Column) -> Column:
        line = F.instr(block, "\n")
        role = F.url_decode(F.substring(block, F.lit(len(HEADER) + 1), line - 1 - len(HEADER)))
        body = F.substring(block, line + 1, F.length(block))
        return F.transform(F.split(body, PART), lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))
