"""Test quality counts against brute force, and each rule against a text designed to fail it."""

import random
import re

import pytest

from claimfold.llm.quality_rules import QualityRule, apply_quality_rules
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    check_passthrough_and_collect,
    generate_text,
    add_conflicting_columns,
)

VALID_TEXT = generate_text("good", 96).replace(". ", " of the ")


def test_counts_match_brute_force_with_edge_cases_and_conflicting_columns(documents):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "a ",
        "b\n",
        "é🙂\t",
        "#<",
        "\r\n",
        " \n",
        "\xa0",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        generate_text(0, 50_000) + " " + generate_text(0, 30_000),
        "a " * 50_000,
    ]
    texts += ["".join(rng.choices(fragments[: 4 + i % 6], k=i)) for i in range(200)]
    docs = documents([*enumerate(texts), (None, VALID_TEXT), (4, "x")])
    rows = check_passthrough_and_collect(
        apply_quality_rules(add_conflicting_columns(docs, "kept", "n_words"))
    )
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert brute_force.quality_counts(row.text).items() <= row.asDict().items()
        assert row.kept == (not row.failed_rules)
    assert apply_quality_rules(documents({})).collect() == []


def test_reports_failed_rule_for_each_invalid_text(documents):
    texts = {
        None: VALID_TEXT,
        "words": None,
        "mean_word_length": re.sub(r"(\w{4,})", r"\1\1\1", VALID_TEXT),
        "symbols_per_word": VALID_TEXT.replace(" of ", " of ### "),
        "stop_word_share": generate_text("good", 96, "cc"),
        "capital_share": re.sub(
            r"\w{4,}", lambda match: match.group().upper(), VALID_TEXT
        ),
        "repeated_word_share": (VALID_TEXT + " " + VALID_TEXT[:200]).replace("\n", " "),
        "repeated_line_share": VALID_TEXT + "\nend" * 6,
        "bullet_line_share": "- " + VALID_TEXT.replace("\n", "\n- "),
        "ellipsis_line_share": VALID_TEXT.replace(".\n", "...\n"),
    }
    docs = documents(list(enumerate(texts.values())))
    rows = apply_quality_rules(docs).orderBy("doc_id").collect()
    assert [row.failed_rules for row in rows] == [
        [name] if name else [] for name in texts
    ]


def test_rule_bounds_are_inclusive(documents):
    texts = {n: "a " * 9 + " ".join(map(str, range(n - 9))) for n in (29, 30, 31)}
    rules = [
        QualityRule("repeated_word_share", most=0.3),
        QualityRule("words", least=30, most=30),
    ]
    assert (
        apply_quality_rules(documents(texts), rules).filter("kept").first().doc_id == 30
    )
    with pytest.raises(ValueError, match="Unknown measures"):
        apply_quality_rules(documents(texts), [QualityRule("length")])


def test_query_plan_has_no_shuffle_or_udf(spark, capsys):
    apply_quality_rules(
        spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    assert not re.search("Exchange|Python|Arrow|Generate", capsys.readouterr().out)
