"""Render conversations for fine-tuning in a format that round-trips losslessly.

The grammar, where content contains no control strings::

    conversation = { turn }
    turn         = turn_start content role_end content turn_end

Each turn is first rendered unescaped and parsed back. If its role and text do not round-trip, it
is rendered with progressively stronger escaping. This prevents text that looks like a control
string from injecting a turn, and leaves all other text unchanged. Only built-in functions are used.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimfold.llm.documents import evaluate_once, text_or_empty

CONV_ID = "conv_id"

_ESCAPE = "&"


@dataclass(frozen=True)
class ChatTemplate:
    """The three control strings that delimit a turn.

    A control string inside content is escaped by writing its first character as a numeric
    character reference, as in ``&#60;/s>``.
    """

    turn_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        reserved_chars = "&#;0123456789" + "".join(
            control[1:] for control in self.controls
        )
        if any(char in reserved_chars for char in first_chars) or any(
            control.startswith(other)
            for control, other in permutations(self.controls, 2)
        ):
            raise ValueError(
                "Control strings must not overlap each other or an escape."
            )

    @property
    def controls(self) -> tuple[str, str, str]:
        """The control strings in the order they appear in a turn."""
        return self.turn_start, self.role_end, self.turn_end

    def render(self, turn: Column) -> Column:
        """Render a struct of ``role`` and ``text`` as a string. Both must already be escaped."""
        start, middle, end = map(F.lit, self.controls)
        return F.concat(start, turn["role"], middle, turn["text"], end)

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text into an array of ``(role, text)``, or null if it is malformed."""
        control_pattern = "|".join(map(re.escape, self.controls))

        def parse_turns(contents: Column) -> Column:
            n_turns = F.floor(F.size(contents) / 3).cast("int")
            turns = F.transform(
                F.array_repeat(F.lit(0), n_turns),
                lambda _, i: _turn_struct(
                    F.get(contents, 3 * i + 1), F.get(contents, 3 * i + 2)
                ),
            )
            return evaluate_once(turns, validate_and_unescape)

        def validate_and_unescape(turns: Column) -> Column:
            is_well_formed = (
                F.array_join(F.transform(turns, self.render), "") == formatted
            )
            return F.when(
                is_well_formed,
                F.transform(turns, lambda turn: _map_turn_fields(self.unescape, turn)),
            )

        return evaluate_once(F.split(formatted, control_pattern), parse_turns)

    def unescape(self, content: Column) -> Column:
        """Replace the template's numeric character references with the original characters."""
        for character in self._escaped_characters:
            content = F.replace(
                content, F.lit(_to_character_reference(character)), F.lit(character)
            )
        return content

    def escaped(self, turn: Column) -> Column:
        """Return the turn with the minimal escaping level that round-trips."""
        escape_fns = [
            lambda content: content,
            self._escape_controls,
            lambda content: self._escape_controls(self._escape_references(content)),
        ]

        def keep_if_round_trips(candidate: Column) -> Column:
            return F.when(
                self.parse(self.render(candidate)) == F.array(turn), candidate
            )

        attempts = [
            evaluate_once(_map_turn_fields(escape, turn), keep_if_round_trips)
            for escape in escape_fns
        ]
        return F.coalesce(
            *attempts, F.raise_error(F.lit("A turn cannot be read back."))
        )

    @property
    def _escaped_characters(self) -> list[str]:
        return [*dict.fromkeys(control[0] for control in self.controls), _ESCAPE]

    def _escape_controls(self, content: Column) -> Column:
        for control in self.controls:
            replacement = _to_character_reference(control[0]) + control[1:]
            content = F.replace(content, F.lit(control), F.lit(replacement))
        return content

    def _escape_references(self, content: Column) -> Column:
        for reference in map(
            _to_character_reference, reversed(self._escaped_characters)
        ):
            replacement = _to_character_reference(_ESCAPE) + reference[1:]
            content = F.replace(content, F.lit(reference), F.lit(replacement))
        return content


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    turns_per_part: int = 256,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows into one row per conversation part.

    The result has ``conv_id``, ``part_no``, ``n_parts``, ``formatted`` and ``loss_spans``. A part
    covers ``turns_per_part`` consecutive turn numbers, so a very long conversation is spread over
    many rows and tasks; concatenate its ``n_parts`` parts in order to get the full text.
    ``loss_spans`` lists the zero-based ``start`` and ``length``, in code points of ``formatted``,
    of each text from ``trained_role``.

    A null role or text is treated as empty. Rows with the same turn number, including duplicates,
    are all kept and sorted by role and text. Null turn numbers sort last, and rows with a null
    ``conv_id`` form one conversation. Extra columns are ignored.
    """
    position = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    source = _turn_struct(text_or_empty("role"), text_or_empty())
    part_no = F.call_function("div", position, F.lit(turns_per_part))
    keyed_turns = turns.select(
        F.struct(CONV_ID, part_no.alias("part_no")).alias("part"),
        F.struct(position.alias("place"), source.alias("source")).alias("it"),
    )
    parts = (
        keyed_turns.groupBy("part")
        .agg(F.sort_array(F.collect_list("it"))["source"].alias("turns"))
        .join(
            _find_multipart_conversations(keyed_turns).hint("shuffle_hash"),
            "part",
            "left",
        )
    )

    def render_part(escaped_turns: Column) -> Column:
        return F.struct(
            F.array_join(F.transform(escaped_turns, template.render), "").alias(
                "formatted"
            ),
            _loss_spans(escaped_turns, template, trained_role).alias("loss_spans"),
        )

    result = evaluate_once(F.transform("turns", template.escaped), render_part)
    n_parts = F.coalesce("n_parts", F.lit(1)).alias("n_parts")
    return parts.select("part.*", n_parts, F.inline(F.array(result)))


def parse_conversations(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add each part's parsed ``turns`` and ``loss_text``, the unescaped text of its loss spans."""

    def extract_span(span: Column) -> Column:
        return template.unescape(
            F.col("formatted").substr(span["start"] + 1, span["length"])
        )

    return parts.withColumns(
        {
            "turns": template.parse(F.col("formatted")),
            "loss_text": F.array_join(F.transform("loss_spans", extract_span), ""),
        }
    )


def conversation_digests(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and checksums of each parsed conversation for comparison with its source.

    ``turns_sha256`` hashes each turn's role and text, both newline-terminated, and ``loss_sha256``
    hashes the text in the loss spans. Partial SHA-256 digests cannot be combined, so unlike
    formatting this requires each conversation to fit in one value. Single-part conversations are
    hashed before the shuffle; only the text of multipart conversations is shuffled again.
    """
    is_single_part = F.col("n_parts") == 1

    def hash_if(condition: Column, text: Column) -> Column:
        return F.when(condition, F.sha2(text, 256)).otherwise(text)

    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    parsed_part = F.struct(
        "part_no",
        hash_if(is_single_part, F.array_join(lines, "")).alias("lines"),
        hash_if(is_single_part, F.col("loss_text")).alias("loss_text"),
    )
    conversations = (
        parse_conversations(parts, template)
        .groupBy(CONV_ID, "n_parts")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sum(F.length("loss_text")).alias("loss_chars"),
            F.sum(F.length("formatted")).alias("formatted_chars"),
            F.sort_array(F.collect_list(parsed_part)).alias("parts"),
        )
    )
    return conversations.select(
        CONV_ID,
        "n_turns",
        hash_if(~is_single_part, F.array_join("parts.lines", "")).alias("turns_sha256"),
        "loss_chars",
        hash_if(~is_single_part, F.array_join("parts.loss_text", "")).alias(
            "loss_sha256"
        ),
        "formatted_chars",
    )


def _find_multipart_conversations(keyed_turns: DataFrame) -> DataFrame:
    """Return ``(part, n_parts)`` for multipart conversations without reading the text column."""
    # Wrap the id in a struct to make the join key null-safe.
    conversation_key = F.struct(f"part.{CONV_ID}").alias("conversation")
    parts = keyed_turns.select("part").distinct().select("part", conversation_key)
    counts = parts.groupBy("conversation").agg(F.count("*").alias("n_parts"))
    return parts.join(counts.filter("n_parts > 1"), "conversation").drop("conversation")


def _loss_spans(turns: Column, template: ChatTemplate, trained_role: str) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        header_length = len(template.turn_start + template.role_end) + F.length(
            turn["role"]
        )
        start = acc["end"] + header_length
        span = F.struct(start.alias("start"), F.length(turn["text"]).alias("length"))
        is_trained = template.unescape(turn["role"]) == trained_role
        spans = F.when(is_trained, F.array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        end = start + F.length(turn["text"]) + len(template.turn_end)
        return F.struct(end.alias("end"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    initial_state = F.struct(F.lit(0).alias("end"), empty_spans.alias("spans"))
    return F.aggregate(turns, initial_state, accumulate_spans)["spans"]


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _map_turn_fields(func: Callable[[Column], Column], turn: Column) -> Column:
    return _turn_struct(func(turn["role"]), func(turn["text"]))


def _to_character_reference(character: str) -> str:
    return f"{_ESCAPE}#{ord(character)};"
