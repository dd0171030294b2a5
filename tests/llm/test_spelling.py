"""Spelling variants against a brute-force comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from thermoload.llm import spelling


def is_near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(texts, least_length: int, least_count: int, times: int) -> set[tuple]:
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    n = {w: c for w, c in n.items() if len(w) >= least_length and c >= least_count}
    near = {w: [v for v in n if is_near(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= times * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def made_up_texts() -> list[str | None]:
    """Invented words of few letters, so that many are near, from once to very often; a chain of variants; odd texts."""
    draw = random.Random(2)
    words = ["".join(draw.choices("abÉé×", k=draw.randint(3, 8))) for _ in range(600)]
    texts: list[str | None] = [" ".join(draw.choices(words, weights=[1 / (i + 1) for i in range(600)], k=2000)) for _ in range(4)]
    texts += ["gardenes " + "gardener " * 5 + "Gardeners " * 25, "z" * 5000 + " " + "z" * 4999, None, "", "123 -- 日本", "one,two\nTHREE"]
    return texts + texts[-3:]


@pytest.mark.parametrize("part", [1 << 14, 16])
def test_variants_equal_brute_force(spark, monkeypatch, part):
    """Also when groups are split into small parts."""
    monkeypatch.setattr(spelling, "PART", part)
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    got = [tuple(r) for r in spelling.spelling_variants(docs, least_length=3, least_count=1, times=5).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(texts, 3, 1, 5)
    roots = {r[0]: r[2] for r in got}
    assert roots["gardenes"] == "gardeners"


def test_no_texts(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
