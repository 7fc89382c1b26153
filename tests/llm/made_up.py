"""Synthetic text generators, edge-case rows and conflicting columns for the operator tests."""

import random

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ran tes vo ul dre",
    "bb": "sch ür ein zwo ak heit pf lo",
    "cc": "é oux qua ille mi ngé eau ça",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "123 456 !!!",
    "x",
    "\0 nul\0byte",
    "日本語のテキスト。もう一つの文！",
    "emoji 🙂🙂 and é and no break   spaces　 ",
    "İstanbul ǅ ß ΣΑΣ",
]

# Column names that collide with the operators' internal columns or require escaping.
CONFLICTING_COLUMNS = """
    row variant results_0 size load salt key runs words digest start item node root a.b `q`
    """.split()


def generate_text(seed: object, n_words: int, language: str = "aa") -> str:
    """Generate random text in eight-word sentences, with a newline after every third sentence."""
    rng = random.Random(str(seed))
    syllables = SYLLABLES[language].split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    separators = [
        ".\n" if i % 24 == 23 else ". " if i % 8 == 7 else " "
        for i in range(n_words - 1)
    ]
    return "".join(
        word + separator for word, separator in zip(words, [*separators, "."])
    )


def apply_random_edits(text: str, n_edits: int, seed: object) -> str:
    """Apply ``n_edits`` random word substitutions, deletions or insertions."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        new_word = f"edit{rng.randrange(40)}"
        words[index : index + 1] = rng.choice(
            [[new_word], [], [new_word, words[index]]]
        )
    return " ".join(words)


def add_conflicting_columns(docs: DataFrame, *output_cols: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``output_cols``, each with its own name as its value."""
    return docs.select(
        "*", *(F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *output_cols))
    )


def check_passthrough_and_collect(df: DataFrame) -> list[Row]:
    """Collect rows, asserting that column names are unique and conflicting columns unchanged."""
    rows = df.collect()
    assert len(set(df.columns)) == len(df.columns)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows
