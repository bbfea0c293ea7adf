"""Conversations as training text, by a declarative template.

A template says how each role's turn opens and closes, whether its text is
learned, and which role may follow which. The roles' order is checked by a
finite-state machine whose table is the template's ``order``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """``open``, the role, a line feed, the text, ``close``; both markers begin with ``<|``."""

    open: str = "<|im_start|>"
    close: str = "<|im_end|>\n"
    learned: Sequence[str] = ("assistant",)
    order: Mapping[str, Sequence[str]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


def escape(text: Column) -> Column:
    r"""Text in which no marker can begin: ``\`` is doubled, and ``<|`` becomes ``<\|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("<\\n|"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<\\n|"), F.lit("\n")))


def format_chats(turns: DataFrame, template: ChatTemplate | None = None, conversation: str = "conv_id",
                 turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Per conversation: its id, ``segments``, ``formatted`` and ``problem``.

    ``segments`` are pieces of the formatted text with a flag ``loss`` that says
    whether a model learns from them; ``formatted`` is all of them joined.
    ``problem`` is null if the roles follow each other as the template allows,
    else the number (from 0) and role of the first turn that does not; the
    conversation is formatted all the same. Turns are put in order by number;
    those of one number by role and text. Null roles and texts count as empty,
    null numbers come first, and other columns are ignored.

    A conversation becomes one value, so it has to fit a task's memory.
    """
    template = template or ChatTemplate()
    steps = F.create_map(*(F.lit(x) for state, following in template.order.items()
                           for to in following for x in (f"{state}\n{to}", to)))

    def segments(t: Column) -> Column:
        def part(value: Column, loss: Column) -> Column:
            return F.struct(value.alias("text"), loss.alias("loss"))
        return F.array(
            part(F.concat(F.lit(template.open), _escape_role(t["role"]), F.lit("\n")), F.lit(False)),
            part(escape(t["text"]), t["role"].isin(*template.learned)),
            part(F.lit(template.close), F.lit(False)))

    def step(state: Column, t: Column) -> Column:
        """The last role and the number of turns so far; stays where no step is allowed."""
        to = F.element_at(steps, F.concat_ws("\n", state["role"], t["role"]))
        stuck = state["problem"].isNotNull() | to.isNull()
        problem = F.coalesce(state["problem"], F.concat_ws(" ", state["n"].cast("string"), t["role"]))
        return F.struct(F.when(stuck, state["role"]).otherwise(to).alias("role"), (state["n"] + 1).alias("n"),
                        F.when(stuck, problem).alias("problem"))

    start = F.struct(F.lit("start").alias("role"), F.lit(0).alias("n"), F.lit(None).cast("string").alias("problem"))
    one = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                   F.coalesce(F.col(text), F.lit("")).alias("text"))
    return (turns.groupBy(F.col(conversation).alias("conversation"))
            .agg(F.sort_array(F.collect_list(one)).alias("turns"))
            .select("conversation", F.flatten(F.transform("turns", segments)).alias("segments"),
                    F.aggregate("turns", start, step, lambda s: s["problem"]).alias("problem"))
            .select(F.col("conversation").alias(conversation), "segments",
                    F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "problem"))


def read_chats(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    template = template or ChatTemplate()
    parts = F.split(formatted, rf"\Q{template.close}\E")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        return F.struct(_unescape_role(F.substr(role, F.lit(len(template.open) + 1))).alias("role"),
                        unescape(F.substr(part, F.length(role) + 2)).alias("text"))
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return digests of what was read.

    ``turns_sha256`` is that of each role and text, a line feed after both;
    ``loss_chars`` and ``loss_sha256`` are of all text to learn from.
    """
    made = format_chats(turns).select(
        "conv_id", "formatted", read_chats(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
        .alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
