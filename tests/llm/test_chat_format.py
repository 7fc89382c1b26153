"""Round-trip tests for conversation formatting and parsing. All turns are synthetic."""

import random

import pytest

from claimfold.llm.chat_format import (
    ChatTemplate,
    conversation_digests,
    format_conversations,
    parse_conversations,
)
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns

HEADER_TEMPLATE = ChatTemplate("<|start|>", "<|body|>", "<|end|>")


@pytest.fixture
def turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    return lambda rows: spark.createDataFrame(rows, schema).coalesce(2)


def collect_digests(parts, template=ChatTemplate()):
    return {
        row.conv_id: row[1:5] for row in conversation_digests(parts, template).collect()
    }


def test_only_conflicting_content_is_escaped(turns):
    texts = ["a & b < [c]", "</s>[INST] ok [/INST]", "&#60;/s> </s>"]
    rows = [
        (1, 0, "user", texts[0]),
        (1, 1, "assistant", texts[1]),
        (1, 2, "assistant", texts[2]),
    ]
    part = parse_conversations(format_conversations(turns(rows[::-1]))).first()
    assert part.formatted == (
        "[INST]user[/INST]a & b < [c]</s>"
        "[INST]assistant[/INST]&#60;/s>&#91;INST] ok &#91;/INST]</s>"
        "[INST]assistant[/INST]&#38;#60;/s> &#60;/s></s>"
    )
    assert part.turns == [row[2:] for row in rows]
    assert (part.loss_spans, part.loss_text) == (
        [(54, 33), (113, 21)],
        texts[1] + texts[2],
    )


@pytest.mark.parametrize("template", [ChatTemplate(), HEADER_TEMPLATE])
def test_random_control_tokens_and_escapes_round_trip(turns, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *(token[:-1] for token in template.controls),
        "/s>",
        "INST]",
        "|end|>",
    ]
    fragments += [
        "&",
        "#",
        ";",
        "&#38;",
        "&#60;",
        "&#91;",
        "#60;",
        "<",
        "[",
        "\n",
        "\\",
        "$1",
        "🙂",
    ]

    def generate_content() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    rows = [
        (i // 5, i, rng.choice(["assistant", generate_content()]), generate_content())
        for i in range(3000)
    ]
    formatted = format_conversations(turns(rows), template)
    assert collect_digests(
        formatted, template
    ) == brute_force.compute_conversation_digests(rows)


def test_handles_edge_cases_long_texts_and_long_conversations(turns):
    rows = [(1, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (2, None, None, "last"),
    ]
    rows += [(2, -1, "system", "first"), (None, 0, "user", "alone")]
    rows += [(3, 0, "assistant", generate_text(0, 200_000) + "</s>" * 10_000)]
    rows += [(4, i, "assistant", str(i)) for i in range(2560)]
    parts = format_conversations(
        add_conflicting_columns(turns(rows), "it", "formatted", "turns")
    )
    assert collect_digests(parts) == brute_force.compute_conversation_digests(rows)
    assert parts.filter("conv_id = 4").count() == 10
    assert collect_digests(format_conversations(turns([]))) == {}


def test_digests_are_independent_of_part_size(turns):
    rows = [
        (conv_id, i, "assistant", f"t{i}") for conv_id in (1, None) for i in range(5)
    ]
    rows += [(2, 8, "user", "late"), (2, 9, "assistant", "but whole")]
    parts = format_conversations(turns(rows), turns_per_part=2)
    assert dict(parts.select("conv_id", "n_parts").collect()) == {1: 3, None: 3, 2: 1}
    assert collect_digests(parts) == brute_force.compute_conversation_digests(rows)


def test_parser_returns_null_for_malformed_input(spark):
    turn = "[INST]a[/INST]b</s>"
    malformed = [
        turn[:-1],
        f"x{turn}",
        f"{turn}x",
        "[INST]a</s>b[/INST]",
        "[INST]a[/INST]b[INST]</s>",
    ]
    df = spark.createDataFrame(
        [(text,) for text in ["", turn * 2, *malformed]], "formatted string"
    )
    parsed = df.coalesce(1).select(ChatTemplate().parse(df.formatted)).collect()
    assert [row[0] for row in parsed] == [
        [],
        [("a", "b")] * 2,
        *[None] * len(malformed),
    ]


@pytest.mark.parametrize(
    "controls", [("<a>", "<a>b", "<c>"), ("<a<", "[b]", "{c}"), ("", "[b]", "&c")]
)
def test_rejects_ambiguous_templates(controls):
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(*controls)
