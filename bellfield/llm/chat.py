"""Format conversations for training: a state machine validates role order, and a chat template renders the turns.

Conversations are partitioned into blocks of consecutive turn numbers, so a very long one is spread over many tasks.
Each block's initial state is precomputed from the roles alone. Within a task, turns are streamed one at a time.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    floor,
    last,
    lit,
    make_valid_utf8,
    struct,
    when,
)

from bellfield.errors import InvalidInputError, InvalidSettingsError
from bellfield.llm.frames import map_rows, to_utf8_bytes
from bellfield.sources.storage import materialize

START_STATE = "start"
_TURNS_SCHEMA = (
    "conv_id long, position long, role string, in_order boolean, text string,"
    " segments array<struct<text: string, loss: boolean>>, divided boolean"
)
_AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,"
    " n_out_of_order long, finished boolean"
)
_PARSED_TURNS_SCHEMA = "position long, parsed string, learned string, n_chars long, in_order boolean, final boolean"


@dataclass(frozen=True)
class Role:
    """A role's turn header, the states it may follow, and whether its text contributes to the training loss.

    The state is ``START_STATE`` or the name of the previous role. ``final`` means the role may end a conversation.
    """

    header: str
    after: tuple[str, ...]
    loss: bool = False
    final: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``marker``, the role's header, the escaped text, ``end`` and ``gap``.

    An unknown role gets the header ``(name): ``, with the name hex-encoded. Within a turn's text, ``escape``,
    ``marker`` and ``end`` are encoded as the escape character followed by 0, 1 or 2, which prevents turn injection.
    """

    roles: Mapping[str, Role] = field(
        default_factory=lambda: {
            "system": Role(" System: ", after=(START_STATE,)),
            "user": Role(" User: ", after=(START_STATE, "system", "assistant")),
            "assistant": Role(
                " Assistant: ", after=("user", "tool"), loss=True, final=True
            ),
            "tool": Role(" Tool: ", after=("assistant", "tool")),
        }
    )
    marker: str = "###"
    end: str = "</turn>"
    gap: str = "\n"
    escape: str = "\\"
    learn_end: bool = False

    def __post_init__(self) -> None:
        headers = [role.header for role in self.roles.values()] + ["("]
        if len(self.escape) != 1 or self.escape in self.marker + self.end + "012":
            raise InvalidSettingsError(
                "the escape must be one character, not 0, 1 or 2, that marker and end do not hold"
            )
        if self.marker[:1] in "012" or self.end[:1] in "012":
            raise InvalidSettingsError(
                "marker and end must not be empty or begin with 0, 1 or 2"
            )
        if any(
            self.end.endswith(self.end[:length]) for length in range(1, len(self.end))
        ):
            raise InvalidSettingsError("the end must not overlap itself")
        if sum(
            header.startswith(prefix) for header in headers for prefix in headers
        ) > len(headers):
            raise InvalidSettingsError(
                "no header may begin with another, or with a parenthesis"
            )

    def step(self, state: str, role: str) -> tuple[str, bool]:
        """Return the next state and whether the transition is valid. An unknown role leaves the state unchanged."""
        return (
            (role, state in self.roles[role].after)
            if role in self.roles
            else (state, False)
        )

    def escaped(self, text: str) -> str:
        for code, token in enumerate((self.escape, self.marker, self.end)):
            text = text.replace(token, f"{self.escape}{code}")
        return text

    def unescaped(self, text: str) -> str:
        for code, token in reversed(
            list(enumerate((self.escape, self.marker, self.end)))
        ):
            text = text.replace(f"{self.escape}{code}", token)
        return text

    def render(self, role: str, text: str) -> list[tuple[str, bool]]:
        """Render one turn as a list of ``(text, loss flag)`` segments."""
        role_config = self.roles.get(role, Role(f"({role.encode().hex()}): ", after=()))
        segments = [
            (self.marker + role_config.header, False),
            (self.escaped(text), role_config.loss),
            (self.end, role_config.loss and self.learn_end),
            (self.gap, False),
        ]
        return [segment for segment in segments if segment[0]]

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text, yielding the role and original text of each turn."""
        role_by_header = {role.header: name for name, role in self.roles.items()}
        header_pattern = re.compile(
            rf"{re.escape(self.marker)}(?:\(([0-9a-f]*)\): |({'|'.join(map(re.escape, role_by_header))}))"
        )
        terminator, offset = self.end + self.gap, 0
        while offset < len(formatted):
            header_match = header_pattern.match(formatted, offset)
            if (
                not header_match
                or (text_end := formatted.find(terminator, header_match.end())) < 0
            ):
                raise InvalidInputError(f"no whole turn begins at character {offset}")
            role = (
                bytes.fromhex(header_match[1]).decode()
                if header_match[2] is None
                else role_by_header[header_match[2]]
            )
            yield role, self.unescaped(formatted[header_match.end() : text_end])
            offset = text_end + len(terminator)


def _get_block_start_states(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return the starting ``position`` and ``state`` of each block in multi-block conversations."""
    last_role = F.max(when(col("role").isin(*template.roles), struct("turn", "role")))[
        "role"
    ]
    blocks_df = turns_df.groupBy("conv_id", "block").agg(
        count("*").alias("n_turns"), last_role.alias("last_role")
    )
    conversation_window = Window.partitionBy("conv_id")
    preceding_window = conversation_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start_states_df = blocks_df.select(
        "conv_id",
        "block",
        coalesce(F.sum("n_turns").over(preceding_window), lit(0)).alias("position"),
        coalesce(
            last("last_role", ignorenulls=True).over(preceding_window), lit(START_STATE)
        ).alias("state"),
        count("*").over(conversation_window).alias("n_blocks"),
    )
    return start_states_df.filter("n_blocks > 1").drop("n_blocks")


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    block_turns: int = 256,
    id_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Apply the chat template to each turn and validate the role order.

    Returns one row per turn with ``conv_id``, ``position``, ``role``, ``in_order``, the formatted ``text``, its
    ``segments`` and ``divided``. A conversation's rows are contiguous and ordered, unless it is ``divided`` into blocks
    of ``block_turns`` turn numbers. A turn with an invalid role transition is still formatted, with ``in_order`` false.

    Null texts and roles become empty strings, and invalid UTF-8 bytes become U+FFFD. Null turn numbers sort last, ties
    are broken by role and text, and duplicate rows are kept. Rows with a null conversation id form one conversation.
    Empty input returns no rows. Texts are never truncated, and other columns are ignored.
    """
    if block_turns < 1:
        raise InvalidSettingsError("a block must hold at least one turn")

    def render_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, _), block_rows in groupby(rows, itemgetter(0, 1)):
            position = 0
            state = START_STATE
            is_multi_block = False
            for _, _, role, text, *block_start in block_rows:
                if role is None:
                    position, state, is_multi_block = *block_start, True
                    continue
                state, in_order = template.step(state, role)
                segments = template.render(role, text)
                yield conv_id, position, role, in_order, "".join(
                    part for part, _ in segments
                ), segments, is_multi_block
                position += 1

    turn_number = col(order_col).cast("long")
    turns_df = turns_df.select(
        col(id_col).cast("long").alias("conv_id"),
        coalesce(floor(turn_number / block_turns), lit(float("inf"))).alias("block"),
        turn_number.alias("turn"),
        make_valid_utf8(to_utf8_bytes(role_col).cast("string")).alias("role"),
        make_valid_utf8(to_utf8_bytes(text_col).cast("string")).alias("text"),
    )
    blocks_df = turns_df.unionByName(
        _get_block_start_states(turns_df, template), allowMissingColumns=True
    )
    sort_keys = "conv_id", "block", asc_nulls_last("position"), "turn", "role", "text"
    return map_rows(
        blocks_df.repartition("conv_id", "block")
        .sortWithinPartitions(*sort_keys)
        .drop("turn"),
        render_partition,
        _TURNS_SCHEMA,
    )


class _ParsedTurn(NamedTuple):
    """The result of parsing one formatted turn."""

    position: int
    parsed: str
    learned: str
    n_chars: int
    in_order: bool
    final: bool


def _parse_turn(
    template: ChatTemplate, position: int, in_order: bool, segments: list[dict]
) -> _ParsedTurn:
    text = "".join(segment["text"] for segment in segments)
    [(role, original_text)] = template.parse(text)
    loss_text = template.unescaped(
        "".join(segment["text"] for segment in segments if segment["loss"])
    )
    is_final = role in template.roles and template.roles[role].final
    return _ParsedTurn(
        position, f"{role}\n{original_text}\n", loss_text, len(text), in_order, is_final
    )


def _summarize_conversation(
    conv_id: int | None, parsed_turns: Iterable[_ParsedTurn]
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = n_chars = n_out_of_order = 0
    for turn in parsed_turns:
        if turn.position != n_turns:
            raise InvalidInputError(
                f"the turns of conversation {conv_id} are not together and in order"
            )
        turns_hash.update(turn.parsed.encode())
        loss_hash.update(turn.learned.encode())
        n_turns += 1
        loss_chars += len(turn.learned)
        n_chars += turn.n_chars
        n_out_of_order += not turn.in_order
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        n_chars,
        n_out_of_order,
        turn.final,
    )


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_conversations`` and summarize the training content of each conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline, text, newline per parsed turn),
    ``loss_chars`` and ``loss_sha256`` (of the unescaped segments included in the loss), ``formatted_chars``,
    ``n_out_of_order`` and ``finished`` (whether the last role may end a conversation).

    Turns are parsed within their existing partitions, so they must still be in the formatter's order or the job fails.
    Only multi-block conversations are shuffled again, because each conversation must be hashed sequentially.
    """

    def parse_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, is_multi_block), conversation in groupby(rows, itemgetter(0, 1)):
            parsed_turns = (_parse_turn(template, *row[2:]) for row in conversation)
            if is_multi_block:
                yield from ((None, conv_id, *turn) for turn in parsed_turns)
            else:
                yield _summarize_conversation(conv_id, parsed_turns), conv_id, *[
                    None
                ] * len(_ParsedTurn._fields)

    def summarize_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conversation in groupby(rows, itemgetter(0)):
            yield _summarize_conversation(
                conv_id, (_ParsedTurn(*row[1:]) for row in conversation)
            )

    turns_df = formatted_df.select(
        "conv_id", "divided", "position", "in_order", "segments"
    )
    parsed_df = materialize(
        map_rows(
            turns_df,
            parse_partition,
            f"summary struct<{_AUDIT_SCHEMA}>, conv_id long, {_PARSED_TURNS_SCHEMA}",
        ),
        "audit",
    )
    multi_block_df = (
        parsed_df.filter("summary IS NULL").drop("summary").repartition("conv_id")
    )
    multi_block_summaries_df = map_rows(
        multi_block_df.sortWithinPartitions("conv_id", "position"),
        summarize_partition,
        _AUDIT_SCHEMA,
    )
    return (
        parsed_df.filter("summary IS NOT NULL")
        .select("summary.*")
        .union(multi_block_summaries_df)
    )
