"""Formats conversations for fine-tuning, with built-in functions only.

A template declares the markers around a turn, which roles are trained on, and a finite-state
machine whose state is the role that spoke last. Every turn becomes three segments, each with its
own loss flag, and is checked against the machine.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    every,
    floor,
    inline,
    lag,
    lit,
    max_by,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from airtrace.functions.logic import any_of
from airtrace.operators.joins import join_null_safe

TURNS_PER_PART = 1024


@dataclass(frozen=True)
class TurnOrder:
    """The roles that may open a conversation, follow each role, and close a conversation."""

    first: Sequence[str] = ("system", "user")
    transitions: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("tool", "assistant"),
        }
    )
    last: Sequence[str] = ("assistant",)

    def allows(self, state: Column, role: Column) -> Column:
        """Whether ``role`` may speak in ``state``, which is null before the first turn."""
        moves = {None: self.first, **self.transitions}
        return any_of(
            state.eqNullSafe(now) & role.isin(*then) for now, then in moves.items()
        )


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``turn_start``, role, ``role_end``, text, ``turn_end``, ``separator``.

    Inside a text or role, ``escape`` and the markers are replaced by ``escape`` and a digit. No
    text can therefore forge a turn, and every text can be restored.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    escape: str = "\\"
    loss_roles: Sequence[str] = ("assistant",)
    loss_on_turn_end: bool = False
    order: TurnOrder = field(default_factory=TurnOrder)

    def __post_init__(self):
        markers = (self.turn_start, self.turn_end, self.role_end)
        if len(self.escape) != 1 or self.escape.isdigit():
            raise ValueError("The escape must be one character other than a digit")
        if any(
            not marker or self.escape in marker or marker[0].isdigit()
            for marker in markers
        ):
            raise ValueError(
                "A marker must not be empty, hold the escape or begin with a digit"
            )
        for marker in (self.turn_end, self.role_end):
            if any(marker.startswith(marker[cut:]) for cut in range(1, len(marker))):
                raise ValueError(
                    f"{marker!r} ends as it begins, so a text could run into it"
                )

    def escaped(self, value: Column, is_role: bool = False) -> Column:
        """A text or role without any control string."""
        for control, code in self._codes(is_role):
            value = replace(value, lit(control), lit(code))
        return value

    def unescaped(self, value: Column) -> Column:
        """The inverse of ``escaped``."""
        for control, code in reversed(self._codes(is_role=True)):
            value = replace(value, lit(code), lit(control))
        return value

    def read_turns(self, formatted: Column) -> Column:
        """The ``role`` and ``text`` of every turn, from a formatted conversation alone."""

        def read(turn: Column) -> Column:
            body = substr(turn, lit(len(self.turn_start) + 1))
            parts = split(body, re.escape(self.role_end), 2)
            role, text = (self.unescaped(parts[place]) for place in (0, 1))
            return struct(role.alias("role"), text.alias("text"))

        turns = split(formatted, re.escape(self.turn_end + self.separator))
        return transform(array_remove(turns, ""), read)

    def _codes(self, is_role: bool) -> list[tuple[str, str]]:
        controls = [
            self.escape,
            self.turn_start,
            self.turn_end,
            *[self.role_end] * is_role,
        ]
        return [
            (control, f"{self.escape}{digit}") for digit, control in enumerate(controls)
        ]


HEADING_TEMPLATE = ChatTemplate(turn_start="### ", role_end=": ", turn_end="</turn>")


def check_turn_order(
    turns: DataFrame,
    order: TurnOrder = TurnOrder(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """``conv_id``, ``position`` from 0, ``role``, ``text`` and whether the turn is ``in_order``.

    Turns are ordered by ``turn``, null last, then by role and text. A null role or text is
    empty, repeated rows are separate turns, and the rows without a ``conv_id`` are one
    conversation. After a turn that is out of order, the machine goes on from its role.

    A long conversation is spread over tasks in parts of ``turns_per_part`` turn numbers. One
    short row per part hands the count of turns and the state on to the next.
    """
    never = lit(2**63 - 1)
    rows = turns.select(
        "conv_id",
        coalesce(col("turn").cast("bigint"), never).alias("turn"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    ).withColumn("part", floor(col("turn") / turns_per_part))
    by_part = Window.partitionBy("conv_id").orderBy("part")
    handed_on = (
        rows.groupBy("conv_id", "part")
        .agg(count("*").alias("turns"), F.max(struct("turn", "role")).alias("last"))
        .select(
            "conv_id",
            "part",
            (F.sum("turns").over(by_part) - col("turns")).alias("earlier_turns"),
            lag("last.role").over(by_part).alias("entry_state"),
        )
        .filter(col("earlier_turns") > 0)
    )
    in_part = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    stepped = rows.withColumns(
        {"step": row_number().over(in_part) - 1, "previous": lag("role").over(in_part)}
    )
    return join_null_safe(stepped, handed_on, ["conv_id", "part"], "left").select(
        "conv_id",
        (zeroifnull("earlier_turns") + col("step")).alias("position"),
        "role",
        "text",
        order.allows(coalesce("previous", "entry_state"), col("role")).alias(
            "in_order"
        ),
    )


def to_segments(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """The rows of ``check_turn_order`` as header, body and footer, each with a ``loss`` flag.

    ``segment`` numbers them through a conversation, and ``text`` is what the model reads. Turns
    that are out of order are formatted like any other, and texts of any length are kept whole.
    Extra input columns are ignored, and an empty table gives no segments.
    """
    trained = col("role").isin(*template.loss_roles)
    role = template.escaped(col("role"), is_role=True)
    layout = {
        "header": (
            concat(lit(template.turn_start), role, lit(template.role_end)),
            False,
        ),
        "body": (template.escaped(col("text")), True),
        "footer": (
            lit(template.turn_end + template.separator),
            template.loss_on_turn_end,
        ),
    }
    segments = (
        struct(
            (col("position") * len(layout) + place).alias("segment"),
            lit(kind).alias("kind"),
            text.alias("text"),
            (trained & lit(has_loss)).alias("loss"),
        )
        for place, (kind, (text, has_loss)) in enumerate(layout.items())
    )
    return check_turn_order(turns, template.order, turns_per_part).select(
        "conv_id", "position", "role", "in_order", inline(array(*segments))
    )


def to_examples(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """One row per ``conv_id``: its ``text``, its ``segments`` with their loss flags, and a verdict.

    It is ``valid`` if every turn is in order; ``first_violation`` is the position of the first
    that is not. It is ``complete`` if its last role may close a conversation. A conversation has
    to fit in one row here; train on the segments themselves if it does not.
    """
    ordered = sort_array(collect_list(struct("segment", "text", "loss")))
    return (
        segments.groupBy("conv_id")
        .agg(
            transform(ordered, lambda segment: segment.dropFields("segment")).alias(
                "segments"
            ),
            every("in_order").alias("valid"),
            F.min(when(~col("in_order"), col("position"))).alias("first_violation"),
            max_by("role", "segment").isin(*template.order.last).alias("complete"),
        )
        .withColumn("text", array_join("segments.text", ""))
    )


def extract_loss_text(segments: Column) -> Column:
    """Everything under the loss mask of an example's segments, still escaped."""
    return array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
