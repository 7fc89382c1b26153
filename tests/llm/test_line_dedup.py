"""Test line, paragraph and sentence deduplication against a brute-force reference."""

import random

import pytest
from pyspark.sql import functions as F

from claimfold.llm.line_dedup import remove_repeated_units
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    check_passthrough_and_collect,
    generate_text,
    add_conflicting_columns,
)

SPLIT_PATTERNS = {
    "sentence": r"(?<=(?:[\n。！？]|[.!?]\s)\s*)(?=\S)",
    "line": r"(?<=\n\s*)(?=\S)",
    "paragraph": r"(?<=\n *\n\s*)(?=\S)",
}


def assert_equal_to_brute_force(rows, expected):
    for row in rows:
        kept_text, spans = expected.get(row.doc_id, (row.text, []))
        assert (row.kept_text, row.removed_spans) == (kept_text, spans), row.doc_id
        assert row.n_removed == len(row.text or "") - len(kept_text or "")


def test_keeps_only_first_occurrence_of_inline_passage(documents):
    passage = generate_text("passage", 56, "cc").replace("\n", " ")
    long_text = generate_text("long", 100_000)
    texts = {
        i: f"{generate_text(i, 20)[:-1]} {passage} {generate_text(-i, 20)}"
        for i in range(1, 301)
    }
    texts |= {
        400: passage.upper().replace(" ", " , "),
        401: "Yes. " * 50,
        402: f"{long_text}\n{long_text}",
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS * 2, 500))
    docs = documents([*texts.items(), (1, texts[1]), (2, texts[2]), (None, passage)])
    rows = check_passthrough_and_collect(
        remove_repeated_units(add_conflicting_columns(docs, "kept_text"))
    )
    assert len(rows) == len(texts) + 3
    assert_equal_to_brute_force(
        rows, brute_force.deduplicate_units(texts, SPLIT_PATTERNS["sentence"], 16)
    )
    assert {row.doc_id for row in rows if passage[100:] in (row.kept_text or "")} == {
        1,
        None,
    }
    assert {row.doc_id for row in rows if row.n_removed} == {*range(2, 301), 400, 402}


@pytest.mark.parametrize("pattern", ["word{}. ", "entry {}\n"])
def test_removes_duplicate_passage_of_short_units(documents, pattern):
    # The lists are synthetic.
    def build_list_text(n_words: int) -> str:
        return "".join(map(pattern.format, range(n_words // len(pattern.split()))))

    prefix = f"{generate_text('before', 20)}\n"
    suffix = generate_text("after", 20)
    texts = [
        build_list_text(60),
        build_list_text(60),
        prefix + build_list_text(60) + suffix,
        build_list_text(50),
        build_list_text(49),
    ]
    rows = sorted(remove_repeated_units(documents(dict(enumerate(texts)))).collect())
    assert [row.kept_text for row in rows] == [
        build_list_text(60),
        "",
        prefix + suffix,
        "",
        build_list_text(49),
    ]
    assert rows[2].removed_spans == [(len(prefix), len(build_list_text(60)))]


def test_removes_short_boilerplate_and_preserves_clean_documents(documents):
    # The footer is synthetic.
    footer = "Made by hand. All rights reserved.\nContact us\n"
    bodies = [footer] * 20 + ["Yes.\n"] * 12 + ["See you soon.\n"] * 9
    bodies += [f"Case {i}. Made by hand. All rights reserved.\n" for i in range(20)]
    bodies += [f"Made by hand. Case {i}. All rights reserved.\n" for i in range(20)]
    bodies += [""] * 1400
    texts = {i: f"Opening {i}.\n{body}Closing {i}." for i, body in enumerate(bodies)}
    rows = remove_repeated_units(documents([*texts.items(), (1, texts[1])])).collect()
    assert len(rows) == len(texts) + 1
    expected = {
        doc_id: (
            texts[doc_id].replace(footer, ""),
            [(texts[doc_id].index(footer), len(footer))],
        )
        for doc_id in range(1, 20)
    }
    assert_equal_to_brute_force(rows, expected)


@pytest.mark.parametrize("unit", ["line", "paragraph"])
def test_keeps_top_ranked_occurrence_of_each_unit(documents, unit):
    rng = random.Random(0)
    lines = [
        generate_text(i, 1 + i % 12) + end
        for i in range(20)
        for end in ("\n", "\r\n", "\n \n")
    ]
    texts = {doc_id: "".join(rng.choices(lines, k=6)) for doc_id in range(40)}
    ranked_df = documents(texts).withColumn("tier", F.expr("nullif(doc_id % 3, 0)"))
    sorted_texts = dict(
        sorted(texts.items(), key=lambda item: (item[0] % 3 or 3, item[0]))
    )
    rows = remove_repeated_units(ranked_df, unit, min_words=1, rank_by="tier").collect()
    assert_equal_to_brute_force(
        rows, brute_force.deduplicate_units(sorted_texts, SPLIT_PATTERNS[unit], 1)
    )


def test_handles_empty_input(documents):
    assert remove_repeated_units(documents({})).collect() == []
