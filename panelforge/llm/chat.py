"""Chat conversations as training text, with a loss mask, from a declarative template."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written and in which order roles may speak.

    ``moves`` is a finite-state machine: state -> role -> next state. A conversation begins
    in ``start`` and is in order if every role has a move and the last state is in ``ends``.
    The model learns only the texts of ``learned`` roles.
    """

    turn_open: str = "<|im_start|>"
    turn_close: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    start: str = "start"
    moves: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    })
    ends: tuple[str, ...] = ("answered",)


def escaped(text: Column) -> Column:
    """``text`` with a backslash put into every ``<|``, so that it holds no control string.
    One more backslash goes where there are some already, which makes it reversible."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_line(role: Column) -> Column:
    """A role on a line of its own; a line break inside it becomes a control string."""
    return F.concat(F.replace(escaped(role), F.lit("\n"), F.lit("<|nl|>")), F.lit("\n"))


def _role_of(line: Column) -> Column:
    return unescaped(F.replace(line, F.lit("<|nl|>"), F.lit("\n")))


def in_order(roles: Column, template: ChatTemplate) -> Column:
    """Whether the template's state machine accepts an array of roles."""
    moves = F.create_map(*[F.lit(x) for state, by_role in template.moves.items()
                           for role, to in by_role.items() for x in (f"{state}\n{role}", to)])
    step = lambda state, role: F.try_element_at(moves, F.concat(state, F.lit("\n"), role))
    return F.aggregate(roles, F.lit(template.start), step,
                       lambda state: F.coalesce(state.isin(*template.ends), F.lit(False)))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, text): ``segments``, an array
    of (text, loss) whose texts joined are the training text, and ``in_order``.

    Turns are sorted by ``turn``, a null one first, then by role and text; repeated rows are
    turns of their own. A null role or text counts as empty. A conversation out of order is
    formatted as well, so the caller decides. A conversation is one training sample, so its
    turns meet in one row. Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    spoken = lambda t: F.array(
        segment(F.concat(F.lit(template.turn_open), _role_line(t["role"])), F.lit(False)),
        segment(escaped(t["text"]), t["role"].isin(*template.learned)),
        segment(F.lit(template.turn_close), F.lit(False)))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.select("conv_id", F.flatten(F.transform("turns", spoken)).alias("segments"),
                          in_order(F.transform("turns", lambda t: t["role"]), template).alias("in_order"))


def training_text(segments: Column) -> Column:
    """The whole formatted text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    after_open = F.split(formatted, re.escape(template.turn_open))

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        begin = F.char_length(role) + 2
        length = F.char_length(piece) - begin + 1 - len(template.turn_close)
        return F.struct(_role_of(role).alias("role"), unescaped(F.substring(piece, begin, length)).alias("text"))

    return F.transform(F.slice(after_open, F.lit(2), F.size(after_open)), turn)


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format ``turns``, read them back from the formatted text, and digest what was read."""
    formatted = format_conversations(turns, template).withColumn("formatted", training_text(F.col("segments")))
    said = formatted.select("conv_id", "in_order", "formatted", read_turns(F.col("formatted"), template).alias("turns"),
                            learned_text(F.col("segments")).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return said.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "in_order")
