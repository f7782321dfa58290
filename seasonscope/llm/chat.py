"""Format conversations for training from a declarative template.

A small state machine over the roles checks the order of turns.  Every turn
becomes segments: marks, which carry no loss, and its text, which carries the
loss flag of its role.  Control strings inside texts are escaped, so that the
formatted text can be read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks around a turn, which roles are learned, and which role may follow which."""

    begin: str = "<s>"
    open_turn: str = "<|im_start|>"
    after_role: str = "\n"
    close_turn: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    #: (state, role) -> state; a turn without an entry makes the order invalid.
    steps: dict[tuple[str, str], str] = field(
        default_factory=lambda: {
            ("start", "system"): "system",
            ("start", "user"): "user",
            ("system", "user"): "user",
            ("user", "assistant"): "assistant",
            ("assistant", "user"): "user",
        }
    )
    final: tuple[str, ...] = ("assistant",)


#: Control strings, as first character and rest; no rest holds a first character.
CONTROL = r"(<)(\\*)(/?s>|\|im_start\|>|\|im_end\|>)|(\[)(\\*)(/?INST\]|/?SYS\])"
ESCAPED = r"(<)\\(\\*)(/?s>|\|im_start\|>|\|im_end\|>)|(\[)\\(\\*)(/?INST\]|/?SYS\])"


def escape(text: Column) -> Column:
    """Put one more backslash after the first character of each control string."""
    return F.regexp_replace(text, F.lit(CONTROL), F.lit(r"$1$4\\$2$5$3$6"))


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, F.lit(ESCAPED), F.lit(r"$1$4$2$5$3$6"))


def _segments(turn: Column, template: Template) -> Column:
    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    no = F.lit(False)
    # A line break would end the role's name early.
    role = escape(F.translate(turn["role"], "\n", " "))
    return F.array(
        piece(F.concat(F.lit(template.open_turn), role, F.lit(template.after_role)), no),
        piece(escape(turn["text"]), turn["role"].isin(*template.learned)),
        piece(F.lit(template.close_turn), no),
    )


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One formatted row per conversation.

    Takes ``(conv_id, turn, role, text)`` rows and returns ``conv_id``,
    ``valid`` (the roles follow the template's steps and end in a final
    state), ``segments`` (texts with loss flags, in order) and ``formatted``
    (the segments joined).  NULL texts and roles are empty; turns are ordered
    by number (NULL first), then role and text, so repeated turn numbers give one result;
    NULL is a conversation of its own.  Each conversation is one output row,
    so its turns must fit in a task.  An empty table gives no rows.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    steps = F.create_map(*[F.lit(x) for (s, r), t in template.steps.items() for x in (f"{s}\n{r}", t)])
    state = F.aggregate(
        "turns",
        F.lit("start"),
        lambda s, t: F.coalesce(F.element_at(steps, F.concat_ws("\n", s, t["role"])), F.lit("invalid")),
    )
    begin = F.array(F.struct(F.lit(template.begin).alias("text"), F.lit(False).alias("loss")))
    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            state.isin(*template.final).alias("valid"),
            F.concat(begin, F.flatten(F.transform("turns", lambda t: _segments(t, template)))).alias("segments"),
        )
        .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
    )


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The ``(role, text)`` turns of a formatted conversation, unescaped."""
    body = F.substring(formatted, len(template.begin) + 1, 2**31 - 1)
    parts = F.split(body, F.lit(r"\Q" + template.close_turn + r"\E"))
    skip = len(template.open_turn)

    def turn(part: Column) -> Column:
        end = F.locate(template.after_role, part)
        return F.struct(
            unescape(F.substring(part, F.lit(skip + 1), end - skip - 1)).alias("role"),
            unescape(F.substring(part, end + len(template.after_role), F.length(part))).alias("text"),
        )

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def digests(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation holds, read back from it.

    ``turns_sha256`` covers role, line break, text, line break of every turn;
    ``loss_sha256`` the unescaped text under the loss flags, nothing between.
    """
    spoken = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return (
        formatted.withColumn("turns", read_turns(F.col("formatted")))
        .withColumn("learned", F.array_join(learned, ""))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(spoken, ""), 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
            "valid",
        )
    )
