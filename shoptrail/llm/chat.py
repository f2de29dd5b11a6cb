"""Render conversations as training text with a loss mask, using built-in Spark functions.

A template defines the turn delimiters and a finite-state machine over roles. The state is the
previous turn's role, so each turn depends only on its predecessor, and even a conversation too
large for one task can be validated and segmented in parallel.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.plans.fence import add_optimizer_barrier
from shoptrail.plans.ordering import (
    COPIES_COLUMN,
    OrderedGroups,
    nulls_last,
    previous_non_null,
    sum_before,
)

_ESCAPE = "\\"
_ROLE_TRANSITIONS = {
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user",),
}


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``turn_start``, role, ``role_end``, text and ``turn_end``."""

    turn_start: str = "### "
    role_end: str = ":\n"
    turn_end: str = "</turn>"
    first_roles: Sequence[str] = ("system", "user")
    next_roles: Mapping[str, Sequence[str]] = field(
        default_factory=_ROLE_TRANSITIONS.copy
    )
    last_roles: Sequence[str] = ("assistant",)
    loss_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        delimiters = self._reserved[1:]
        if any(
            not delimiter or delimiter[0].isdigit() or _ESCAPE in delimiter
            for delimiter in delimiters
        ):
            raise ValueError(
                "A mark must not be empty, start with a digit or hold a backslash."
            )
        # Prevent a text suffix and a delimiter prefix from combining into a spurious delimiter.
        if any(
            "".join(delimiters).count(delimiter[0]) > 1
            for delimiter in (self.role_end, self.turn_end)
        ):
            raise ValueError(
                "role_end and turn_end must each start with a character of their own."
            )

    def escape(self, text: Column) -> Column:
        """Escape each backslash and delimiter as a backslash followed by a digit."""
        for code, reserved in enumerate(self._reserved):
            text = F.replace(text, F.lit(reserved), F.lit(f"{_ESCAPE}{code}"))
        return text

    def unescape(self, text: Column) -> Column:
        """Undo :meth:`escape`."""
        for code, reserved in reversed(list(enumerate(self._reserved))):
            text = F.replace(text, F.lit(f"{_ESCAPE}{code}"), F.lit(reserved))
        return text

    def allows(self, previous_role: Column, role: Column) -> Column:
        """Return whether ``role`` may follow ``previous_role``, which is null for the first turn."""
        is_allowed = F.when(previous_role.isNull(), role.isin(*self.first_roles))
        for from_role, to_roles in self.next_roles.items():
            is_allowed = is_allowed.when(
                previous_role == from_role, role.isin(list(to_roles))
            )
        return is_allowed.otherwise(False)

    def parse(self, formatted: Column | str) -> Column:
        """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""

        def parse_turn(raw_turn: Column) -> Column:
            body = F.substr(raw_turn, F.lit(len(self.turn_start) + 1))
            role = F.substring_index(body, self.role_end, 1)
            text = F.substr(body, F.length(role) + len(self.role_end) + 1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    @property
    def _reserved(self) -> tuple[str, ...]:
        return _ESCAPE, self.turn_start, self.role_end, self.turn_end


def build_chat_segments(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Explode each row of ``conv_id``, ``turn``, ``role`` and ``text`` into three segments.

    ``position`` is the 1-based turn index, and ``part`` 0 to 2 identifies the header, escaped text
    and end delimiter. ``loss`` is true only for the text of a role in ``loss_roles``. Turns that
    the state machine does not allow are still emitted, with ``in_order`` set to false.

    A null role or text is treated as empty. Null turns sort last, rows with a null ``conv_id`` form
    one conversation, and tied rows are all kept, ordered by role and then by text hash.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    normalized_turns = turns.select("conv_id", "turn", role, text)
    sort_keys = [*nulls_last("turn"), "role", F.xxhash64("text")]
    numbered_turns = (
        OrderedGroups.of(normalized_turns, ["conv_id"], sort_keys)
        .scan(
            role_before=previous_non_null("role"),
            turns_before=sum_before(COPIES_COLUMN),
        )
        .numbered("position")
    )
    role = F.col("role")
    previous_role = F.expr("if(position = turns_before + 1, role_before, role)")
    header = F.concat(
        F.lit(template.turn_start), template.escape(role), F.lit(template.role_end)
    )
    parts = F.array(header, template.escape(F.col("text")), F.lit(template.turn_end))
    return numbered_turns.select(
        "conv_id",
        "position",
        role,
        template.allows(previous_role, role).alias("in_order"),
        F.posexplode(parts).alias("part", "segment"),
    ).withColumn("loss", (F.col("part") == 1) & role.isin(list(template.loss_roles)))


def check_turn_order(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Validate the turn order of each ``conv_id``. Supports conversations of any length.

    ``first_bad_turn`` is the position of the first out-of-order turn, or null if the order is
    ``valid``. A valid conversation is ``complete`` if it ends with a role in ``last_roles``.
    """
    return segments.groupBy("conv_id").agg(*_turn_order_aggregates(template))


def render_conversations(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return the validation result, ordered ``segments`` and ``formatted`` text per ``conv_id``.

    The text is a single value, so each conversation must fit in one task. Unaggregated segments
    have no such limit.
    """
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("position", "part", "segment", "loss"))
    )
    conversations = segments.groupBy("conv_id").agg(
        *_turn_order_aggregates(template), sorted_segments.alias("segments")
    )
    return add_optimizer_barrier(conversations, "segments").withColumn(
        "formatted", F.concat_ws("", "segments.segment")
    )


def fingerprint_conversations(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and digests of rendered conversations to reconcile against their source.

    ``turns_sha256`` covers each parsed turn's role and text, each followed by a line feed.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text of segments where ``loss`` is true.
    """
    loss_segments = F.filter("segments", lambda segment: segment.loss).segment
    parsed_columns = {
        "turns": template.parse("formatted"),
        "trained": template.unescape(F.concat_ws("", loss_segments)),
    }
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return add_optimizer_barrier(
        conversations.withColumns(parsed_columns), *parsed_columns
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
        "complete",
    )


def _turn_order_aggregates(template: ChatTemplate) -> list[Column]:
    is_valid = F.bool_and("in_order")
    last_role = F.max_by("role", "position")
    return [
        is_valid.alias("valid"),
        (is_valid & last_role.isin(list(template.last_roles))).alias("complete"),
        F.min(F.when(~F.col("in_order"), F.col("position"))).alias("first_bad_turn"),
    ]
