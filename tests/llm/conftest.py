"""Small made-up documents with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def odd_rows():
    """Rows of documents: near and exact copies, repeated passages, nulls, blanks, a long text, repeated rows."""
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 6))) for _ in range(400)]
    passage = " ".join(rng.choice(words) for _ in range(50))
    rows = []
    for i in range(60):
        own = [rng.choice(words) for _ in range(rng.choice([3, 40, 120, 300]))]
        text = " ".join(own)
        if i % 7 == 0:
            text = f"{text}\n{passage}. end{i}"
        rows.append((i, text, rng.choice(["en", "de", None]), f"src{i % 3}", len(text)))
    for i in range(60, 80):
        base = rows[(i * 7) % 20][1]
        changed = base.upper() if i % 2 else base + " tail"
        rows.append((i, changed, "en", "src0", len(changed)))
    rows += [
        (80, None, "en", None, None),
        (81, "", "en", "", 0),
        (82, " \t\n\x0b\x0c\r ", None, "src1", 7),
        (83, "one", "en", "src1", 3),
        (84, "é ß x " * 40, "fr", "ü", 240),
        (85, "same " * 100, "en", "src2", 500),
        (86, " ".join(rng.choice(words) for _ in range(30000)), "en", "src2", 0),
        (5, rows[5][1], rows[5][2], rows[5][3], rows[5][4]),  # a repeated row
        (5, rows[5][1], rows[5][2], rows[5][3], rows[5][4]),
        (None, "no id at all", "en", "src1", 12),
        (None, None, None, None, None),
    ]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows as a table, with extra columns named like those that operators add."""
    docs = spark.createDataFrame(odd_rows, SCHEMA)
    return docs.selectExpr("*", "'x' as kept", "1 as fingerprint", "2 as size", "3 as start", "'y' as _source_x")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
