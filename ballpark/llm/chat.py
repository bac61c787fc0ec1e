"""Format conversations as training text with a chat template, and validate turn order with a state machine.

Implemented entirely in Spark SQL. Conversations are split into parts with a bounded number of turns, so that even a
very long conversation is distributed across tasks.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from ballpark.errors import InvalidOptionsError
from ballpark.operators.joins import Lookup
from ballpark.sources.scratch import stage

_ESCAPE_CHAR = "\\"
_ROLE_PLACEHOLDER = "{role}"
_REJECTED_STATE = "rejected"


@dataclass(frozen=True)
class TurnFormat:
    """The delimiters around a turn's text, and whether the text and closing delimiter are included in the loss mask."""

    opener: str
    closer: str
    loss: bool = False
    closer_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Turn formats by role. ``other`` is the fallback format, whose opener has a ``{role}`` placeholder.

    To prevent control token injection, any of the ``controls`` found in the text is escaped with a backslash after its
    first character. If backslashes are already present there, one more is added so that escaping stays reversible.
    All other backslashes, such as those in code, are unchanged.
    """

    begin: str
    turns: Mapping[str, TurnFormat]
    other: TurnFormat
    controls: tuple[str, ...]

    def __post_init__(self):
        if any(
            len(control) < 2 or _ESCAPE_CHAR in control for control in self.controls
        ):
            raise InvalidOptionsError(
                "A control string needs two characters or more, and no backslash"
            )
        for first, second in product(self.controls, repeat=2):
            if first in second != first or any(
                second.startswith(first[offset:]) for offset in range(1, len(first))
            ):
                raise InvalidOptionsError(
                    f"The control strings {first} and {second} can overlap"
                )
        before_role, _, after_role = self.other.opener.partition(_ROLE_PLACEHOLDER)
        openers = [
            *(turn_format.opener for turn_format in self.turns.values()),
            before_role,
        ]
        if not all(
            delimiter.startswith(self.controls) for delimiter in (*openers, after_role)
        ):
            raise InvalidOptionsError(
                "Every opener, and what follows a role's name, must begin with a control string"
            )
        if sum(
            first.startswith(second) for first, second in product(openers, repeat=2)
        ) > len(openers):
            raise InvalidOptionsError("No opener may begin with another")

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._starts_of_controls(), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, rf"({self._starts_of_controls()})\\", "$1")

    def _starts_of_controls(self) -> str:
        """Return a regex matching the first character of a control token, allowing backslashes before the remainder."""
        suffixes_by_char = defaultdict(list)
        for control in self.controls:
            suffixes_by_char[re.escape(control[0])].append(re.escape(control[1:]))
        return "|".join(
            rf"{first_char}(?=\\*+(?:{'|'.join(suffixes)}))"
            for first_char, suffixes in suffixes_by_char.items()
        )

    def segments(self, turn: Column) -> Column:
        """Return a turn's opener, text and closer as an array of segments, each with a ``loss`` flag."""

        def render_turn(turn_format: TurnFormat) -> Column:
            before_role, placeholder, after_role = turn_format.opener.partition(
                _ROLE_PLACEHOLDER
            )
            opener = (
                concat(lit(before_role), self.escape(turn["role"]), lit(after_role))
                if placeholder
                else lit(before_role)
            )
            parts = [
                (opener, False),
                (self.escape(turn["text"]), turn_format.loss),
                (lit(turn_format.closer), turn_format.closer_loss),
            ]
            return array(*(_build_segment_struct(text, loss) for text, loss in parts))

        role_cases = (
            when(turn["role"] == role, render_turn(turn_format))
            for role, turn_format in self.turns.items()
        )
        return coalesce(*role_cases, render_turn(self.other))

    def read_turns(self, formatted_text: Column) -> Column:
        """Parse formatted text back into the ``role`` and ``text`` of each turn."""
        role_formats = [*self.turns.items(), (None, self.other)]
        opener_pattern = "|".join(
            re.escape(turn_format.opener.partition(_ROLE_PLACEHOLDER)[0])
            for _, turn_format in role_formats
        )

        def parse_turn(
            turn: Column, role: str | None, turn_format: TurnFormat
        ) -> Column:
            before_role, _, after_role = turn_format.opener.partition(_ROLE_PLACEHOLDER)
            pattern = rf"(?s)\A{re.escape(before_role)}(.*?){re.escape(after_role)}(.*){re.escape(turn_format.closer)}\z"
            role_name, text = (
                self.unescape(regexp_extract(turn, pattern, group)) for group in (1, 2)
            )
            role_name = role_name if role is None else lit(role)
            return when(
                turn.startswith(before_role),
                struct(role_name.alias("role"), text.alias("text")),
            )

        turns = split(formatted_text, f"(?={opener_pattern})")
        return array_compact(
            transform(
                turns,
                lambda turn: coalesce(
                    *(parse_turn(turn, *entry) for entry in role_formats)
                ),
            )
        )


INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    turns={
        "system": TurnFormat("[SYS] ", " [/SYS]"),
        "user": TurnFormat("[INST] ", " [/INST]"),
        "assistant": TurnFormat("[REPLY] ", "</s>", loss=True),
    },
    other=TurnFormat("[ROLE]{role}[/ROLE] ", " [/TURN]"),
    controls=(
        "<s>",
        "</s>",
        "[SYS]",
        "[/SYS]",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[ROLE]",
        "[/ROLE]",
        "[/TURN]",
    ),
)


@dataclass(frozen=True)
class TurnStateMachine:
    """A finite-state machine for turn order. ``transitions`` maps each state and allowed role to the next state.

    The first state is the initial state. A turn with no matching transition permanently rejects the conversation.
    """

    transitions: Mapping[str, Mapping[str, str]]
    final_states: tuple[str, ...]

    def states(self) -> list[str]:
        return [*self.transitions, _REJECTED_STATE]

    def run(self, turns: Column) -> Column:
        """Return the resulting ``state`` and number of ``accepted`` turns for each possible start state, by index."""
        states = self.states()
        rejected_index = states.index(_REJECTED_STATE)

        def apply_transition(acc: Column, turn: Column) -> Column:
            transition_cases = (
                when(
                    (acc["state"] == states.index(state)) & (turn["role"] == role),
                    states.index(target),
                )
                for state, targets_by_role in self.transitions.items()
                for role, target in targets_by_role.items()
            )
            next_state = coalesce(*transition_cases, lit(rejected_index))
            return _build_state_struct(
                next_state,
                acc["accepted"] + (next_state != rejected_index).cast("long"),
            )

        start_states = sequence(lit(0), lit(rejected_index))
        return transform(
            start_states,
            lambda state: aggregate(
                turns, _build_state_struct(state, lit(0)), apply_transition
            ),
        )

    @staticmethod
    def chain(part_results: Column) -> Column:
        """Compose the ``run`` results of consecutive parts into a single result, starting from the initial state."""

        def merge(acc: Column, part_result: Column) -> Column:
            transition = part_result[acc["state"]]
            return _build_state_struct(
                transition["state"], acc["accepted"] + transition["accepted"]
            )

        return aggregate(part_results, _build_state_struct(lit(0), lit(0)), merge)


DIALOGUE_STATE_MACHINE = TurnStateMachine(
    transitions={
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    final_states=("answered",),
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    state_machine: TurnStateMachine = DIALOGUE_STATE_MACHINE,
    part_turns: int = 256,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``, keeping out-of-order turns.

    Returns one row per zero-based ``part`` of a conversation, with at most ``part_turns`` turns; ``n_parts`` is usually
    1. Each row has the ``segments`` (``text`` and ``loss``) and their concatenated ``text``. The conversation-level
    validation result is repeated on every part: ``valid`` if no turn is out of order, otherwise the zero-based
    ``first_bad_turn``, and ``complete`` if the conversation is valid and ends in a final state.

    Null texts and roles are treated as empty strings, and text is never truncated. Null turn numbers sort last, ties
    are broken by role and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form a
    single conversation. Extra columns are ignored, and empty input produces empty output.
    """
    if part_turns < 1:
        raise InvalidOptionsError("A part must span at least one turn")
    keyed_df = _assign_part_keys(turns, part_turns)

    def collect_sorted_turns(*columns: str) -> DataFrame:
        return keyed_df.groupBy("key").agg(
            sort_array(collect_list(struct(*columns))).alias("turns")
        )

    # Only each part's state transitions (a few integers) are collected per conversation.
    outcome = state_machine.chain(col("parts.run"))
    validation_df = (
        collect_sorted_turns("turn", "role")
        .groupBy("key.conv_id")
        .agg(
            sort_array(
                collect_list(
                    struct("key", state_machine.run(col("turns")).alias("run"))
                )
            ).alias("parts")
        )
        .select(col("parts.key").alias("keys"), outcome.alias("outcome"))
        .select(
            posexplode("keys").alias("position", "key"),
            size("keys").alias("n_parts"),
            lit(state_machine.states())[col("outcome.state")].alias("state"),
            "outcome.accepted",
        )
    )
    turn_segments = flatten(transform("turns", template.segments))
    segments = when(
        col("position") == 0,
        array_prepend(turn_segments, _build_segment_struct(lit(template.begin), False)),
    )
    is_valid = col("state") != _REJECTED_STATE
    return (
        collect_sorted_turns("turn", "role", "text")
        .join(validation_df, "key")
        .select(
            "key.conv_id",
            col("position").cast("long").alias("part"),
            "n_parts",
            segments.otherwise(turn_segments).alias("segments"),
            is_valid.alias("valid"),
            when(~is_valid, col("accepted")).alias("first_bad_turn"),
            col("state").isin(*state_machine.final_states).alias("complete"),
        )
        .withColumn("text", array_join("segments.text", ""))
    )


def audit_formatted_conversations(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Parse each conversation from its formatted parts and compute checksums to compare against the source.

    ``turns_sha256`` covers the role, a newline, the text and a newline for every turn. ``loss_sha256`` covers all text
    included in the loss mask. SHA-256 digests cannot be combined, so the text of a multi-part conversation is
    collected into one row before hashing.
    """
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    text_columns = ("listed", "learnt")
    digest_sql = (
        "IF(n_parts = 1, parts[0].{0}, sha2(array_join(parts.{0}, ''), 256))".format
    )
    return (
        formatted_df.select(
            "*",
            template.read_turns(col("text")).alias("turns"),
            array_join(
                transform(loss_texts, lambda text: template.unescape(text)), ""
            ).alias("learnt"),
        )
        .selectExpr(
            "*",
            r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '') AS listed",
        )
        .withColumn("loss_chars", length("learnt"))
        .withColumns(
            {
                column: expr(f"IF(n_parts = 1, sha2({column}, 256), {column})")
                for column in text_columns
            }
        )
        .groupBy("conv_id", "n_parts", "valid", "complete", "first_bad_turn")
        .agg(
            expr("sum(size(turns)) AS n_turns"),
            expr("sum(loss_chars) AS loss_chars"),
            expr("sum(length(text)) AS formatted_chars"),
            expr("sort_array(collect_list(struct(part, listed, learnt))) AS parts"),
        )
        .selectExpr(
            "conv_id",
            "n_turns",
            f"{digest_sql('listed')} AS turns_sha256",
            "loss_chars",
            f"{digest_sql('learnt')} AS loss_sha256",
            "formatted_chars",
            "valid",
            "complete",
            "first_bad_turn",
        )
    )


def _assign_part_keys(turns: DataFrame, part_turns: int) -> DataFrame:
    """Assign each turn the ``key`` of its part. Keys sort in turn order.

    A part is a range of turn numbers. Ranges that exceed ``part_turns`` rows because of null or duplicate turn numbers
    are sorted globally and split further.
    """
    span_keys = ["conv_id", "span"]
    turn_columns = ("turn", "role", "text")
    turns_df = turns.selectExpr(
        "conv_id",
        f"coalesce(bigint(turn) div {part_turns}, {2**63 - 1}L) AS span",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
        "0L AS piece",
    )
    oversized_lookup = Lookup.of(
        turns_df.groupBy(*span_keys)
        .count()
        .filter(f"count > {part_turns}")
        .drop("count")
    )
    if oversized_lookup.measures["rows"]:
        # Row ids break ties between duplicate rows. Materialize them so that they are stable across task retries.
        numbered_df = oversized_lookup.join_to(turns_df, span_keys, "semi").withColumn(
            "piece", monotonically_increasing_id()
        )
        sorted_df = stage(numbered_df, "turns").orderBy(
            *span_keys, *turn_columns, "piece"
        )
        split_df = stage(
            sorted_df.withColumn(
                "piece", expr(f"monotonically_increasing_id() div {part_turns}")
            ),
            "turns",
        )
        turns_df = oversized_lookup.join_to(turns_df, span_keys, "anti").unionByName(
            split_df
        )
    return turns_df.select(struct(*span_keys, "piece").alias("key"), *turn_columns)


def _build_segment_struct(text: Column, loss: bool) -> Column:
    return struct(text.alias("text"), lit(loss).alias("loss"))


def _build_state_struct(state: Column, accepted_count: Column) -> Column:
    return struct(state.alias("state"), accepted_count.cast("long").alias("accepted"))
