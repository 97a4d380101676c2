"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéü"]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "key",
    "row",
    "words",
    "lot",
    "block",
    "kept",
    "score",
    "n_tokens",
    "a.b",
)


def generate_text(seed, n_words):
    """Generate a text of ``n_words`` synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_words(text, *positions):
    """Replace the words at the given positions with a placeholder."""
    words = text.split()
    for position in positions:
        words[position] = f"changed{positions[0]}x{positions[-1]}"
    return " ".join(words)


def make_documents_df(spark, rows, sources=None):
    """Build a three-partition DataFrame of ``(doc_id, text)`` pairs plus ``CLASHING_COLUMNS``."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "source": pa.array(sources or [None] * len(rows), pa.string()),
        **{
            name: pa.array([name] * len(rows), pa.string()) for name in CLASHING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def make_numbered_documents_df(spark, texts):
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_df(spark, list(enumerate(texts)))


LONG_TEXT = generate_text("long", 60_000)

# Null and blank texts, a null ID, a duplicate row, two texts sharing an ID and a very long text.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \n\t"),
    (None, generate_text("no id", 120)),
    (904, generate_text("twice", 120)),
    (904, generate_text("twice", 120)),
    (905, generate_text("one", 120)),
    (905, generate_text("other", 120)),
    (-906, LONG_TEXT),
]
