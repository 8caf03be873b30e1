"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "north": "the ing er an ould wh st ion ly ed".split(),
    "south": "ci ón la do que ña mi ar os ez".split(),
    "east": "ко на ли ст во ра ни ть же по".split(),
}

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "one", "12 34 !!", "é😀 ß \x00 İ x", "a" * 3000]

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMNS = (
    "score rejected count start length node group size weight anchor name digest key row "
    "id_order id_tiebreak kept class_id copies verdict taken _salt _row a.b"
).split()


def generate_text(rng: random.Random, num_words: int, lang: str = "north") -> str:
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame from texts or ``doc_id, text`` tuples with optional ``lang, source``."""
    records = []
    for index, row in enumerate(rows):
        fields = row if isinstance(row, tuple) else (index, row)
        doc_id, text, lang, source = (*fields, *("north", "web")[len(fields) - 2 :])
        records.append(
            (doc_id, text, lang, source, None if text is None else len(text))
        )
    return spark.createDataFrame(records, DOCUMENT_SCHEMA).coalesce(num_partitions)


def generate_edge_case_rows(rng: random.Random) -> list[tuple]:
    """Generate nulls in every column, unusual and very long texts, and duplicate IDs and rows."""
    duplicate_row = (901, generate_text(rng, 60), "north", "web")
    return [
        *(
            (800 + index, text, "north", "web")
            for index, text in enumerate(EDGE_CASE_TEXTS)
        ),
        (None, None, None, None),
        (None, generate_text(rng, 50), "north", "web"),
        (-5, generate_text(rng, 50), None, None),
        (900, generate_text(rng, 40), "north", "books"),
        (900, generate_text(rng, 45), "north", "books"),
        duplicate_row,
        duplicate_row,
        (2**62, generate_text(rng, 60_000), "north", ""),
    ]


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"map('x', 1) AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def to_multiset(rows) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, rows))
