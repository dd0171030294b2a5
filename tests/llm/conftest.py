"""Small made-up corpora, with the rows that break text code: nulls, blanks, repeats, ties, odd characters."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts() -> list[str | None]:
    """Invented texts: copies, near copies, shared passages, and texts without words."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdeéñ") for _ in range(draw.randint(2, 7))) for _ in range(3000)]
    passage = " ".join(draw.choices(words, k=70))
    texts: list[str | None] = [None, "", " \n\t ", "One", "one", "A  b\n\n c", "\x00nul\x0b", "日本語 テスト 🙂 é", "of " * 300]
    for _ in range(25):
        own = draw.choices(words, k=draw.randint(30, 160))
        texts.append(" ".join(own))
        near = list(own)
        near[draw.randrange(len(near))] = "changed"
        texts += [" ".join(near), " ".join(own).capitalize()]
    texts += [" ".join(draw.choices(words, k=20)) + " " + passage + "\n" + " ".join(draw.choices(words, k=20)) for _ in range(4)]
    base = draw.choices(words, k=200)
    for i in range(30):  # a group whose members differ from each other about as much as links allow
        near = list(base)
        for at in draw.sample(range(200), 3):
            near[at] = f"x{i}{at}"
        texts.append(" ".join(near))
    return texts + texts[9:14]


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i * 3, t, "en", ["b", "a", None][i % 3], None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
