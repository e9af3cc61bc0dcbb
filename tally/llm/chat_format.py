"""Turn chats into training text with a loss mask, from a declarative template.

A finite-state machine reads the roles of a conversation in turn order and says
whether the order is valid.  The template gives each turn three segments, its
opening, its text and its closing; only texts of the roles in ``loss_roles`` are
trained on.  Control strings inside texts are escaped, so a text can't open or
close a turn, and reading the result back gives exactly the turns that went in.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What may follow in each state.  A role that a state doesn't list is out of order.
TURN_ORDER = {
    "start": {"system": "instructed", "user": "asked"},
    "instructed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked", "tool": "looked_up"},
    "looked_up": {"tool": "looked_up", "assistant": "answered"},
}
FINAL_STATES = ("answered",)


@dataclass(frozen=True)
class Template:
    """How a turn is written: ``opening`` role ``after_role`` text ``closing``.

    Both marks start with ``<|``, which never stands in an escaped text.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    loss_roles: tuple[str, ...] = ("assistant",)


CHAT = Template()


def escape(text: Column) -> Column:
    """Put a backslash between ``<`` and ``|``, and one more where some stand there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Take one backslash back out of each ``<\\|``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def order_state(roles: Column) -> Column:
    """The state after the last of ``roles``, or ``invalid`` once a role is out of order."""

    def step(state: Column, role: Column) -> Column:
        follows = F.lit("invalid")
        for name, moves in TURN_ORDER.items():
            for mover, target in moves.items():
                follows = F.when((state == name) & (role == mover), F.lit(target)).otherwise(follows)
        return follows

    return F.aggregate(roles, F.lit("start"), step)


def format_chats(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", template: Template = CHAT
) -> DataFrame:
    """``conv_col``, ``segments`` (array of ``text`` and ``loss``), ``formatted`` and ``valid_order`` of each conversation.

    Turns are ordered by ``turn_col``, then role and text; repeated rows are repeated turns.  A NULL text or role counts as
    empty.  A conversation whose roles are out of order is written all the same, with ``valid_order`` false.  Roles are
    percent-encoded, which changes nothing in the usual ones.  Rows without a conversation id form one conversation.
    Other columns are not read.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    chats = turns.select(F.col(conv_col).alias("conv"), turn.alias("row")).groupBy("conv").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(row: Column) -> Column:
        opening = F.concat(F.lit(template.opening), F.url_encode(row["role"]), F.lit(template.after_role))
        trained = row["role"].isin(*template.loss_roles)
        return F.array(segment(opening, F.lit(False)), segment(escape(row["text"]), trained), segment(F.lit(template.closing), F.lit(False)))

    out = chats.withColumn("segments", F.flatten(F.transform("rows", written)))
    valid = order_state(F.transform("rows", lambda row: row["role"])).isin(*FINAL_STATES)
    return out.select(
        F.col("conv").alias(conv_col),
        "segments",
        F.array_join(F.transform("segments", lambda part: part["text"]), "").alias("formatted"),
        valid.alias("valid_order"),
    )


def read_turns(formatted: Column | str, template: Template = CHAT) -> Column:
    """The turns, as structs of ``role`` and ``text``, read back from formatted text."""
    text = F.col(formatted) if isinstance(formatted, str) else formatted
    marks = F.split(text, r"\Q" + template.closing + r"\E")

    def turn(part: Column) -> Column:
        body = part.substr(F.lit(len(template.opening) + 1), F.length(part))
        role = F.substring_index(body, template.after_role, 1)
        said = body.substr(F.length(role) + len(template.after_role) + 1, F.length(body))
        return F.struct(F.url_decode(role).alias("role"), unescape(said).alias("text"))

    return F.transform(F.filter(marks, lambda part: part != ""), turn)


def loss_text(segments: Column | str) -> Column:
    """Everything under the loss mask, unescaped."""
    trained = F.filter(segments, lambda part: part["loss"])
    return F.array_join(F.transform(trained, lambda part: unescape(part["text"])), "")


def format_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: turns and trained text, as sizes and digests, and whether
    its roles are in order."""
    done = format_chats(turns).select("conv_id", "formatted", "valid_order", read_turns("formatted").alias("turns"), loss_text("segments").alias("trained"))
    listed = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid_order",
    )
