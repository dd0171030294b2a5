"""Exact copies, near copies, repeated lines and shared passages, against brute force."""

from __future__ import annotations

import random
import re
from thermoload.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from thermoload.llm.passages import MIN_WORDS, shared_passages
from thermoload.llm.similar_texts import drop_similar, similar_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def grouped(sets: dict, percent: int) -> dict:
    """The smallest key that links reach, by comparing all pairs."""
    group = {k: k for k in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != least or group[b] != least
            group[a] = group[b] = least
    return group


def shingles(text: str | None, n: int) -> set:
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_exact_copies(docs, texts):
    folded = [(t or "").translate(LOWER) for t in texts]
    for row in exact_duplicates(docs).collect():
        same = [i * 3 for i, t in enumerate(folded) if t == folded[row.key // 3]]
        assert (row.keep_key, row.group_size, row.kept) == (max(same), len(same), row.key == max(same))


def test_repeated_rows_keep_one(docs, texts):
    kept = drop_exact_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert kept.count() == len({(t or "").translate(LOWER) for t in texts})


def test_near_copies_by_shingles(docs, texts):
    for n, percent in ((4, 85), (5, 80)):
        sets = {i * 3: shingles(t, n) for i, t in enumerate(texts)}
        expected = grouped(sets, percent)
        found = similar_groups(docs, n=n, percent=percent).collect()
        assert {r.doc_id: r.group for r in found} == expected
        assert {r.doc_id: r.n_elements for r in found} == {k: len(s) for k, s in sets.items()}


def test_short_texts_link_with_one_word_more(spark):
    """Sets of 6 and 7 shingles at 85 %, and of 4 and 5 at 80 %, in a corpus whose repeats make pairs the keys of small sets."""
    long = " ".join(f"r{i}" for i in range(60))
    for n, percent, size in ((4, 85, 6), (5, 80, 4)):
        short = " ".join(f"s{i}" for i in range(size + n - 1))
        texts = [short, short + " more", *[long] * 8]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        found = {r.doc_id: r.group for r in similar_groups(docs, n=n, percent=percent).collect()}
        assert found == grouped({i: shingles(t, n) for i, t in enumerate(texts)}, percent)
        assert found[1] == 0


def test_near_copies_leave_one_and_all_wordless(docs, texts):
    sets = {i * 3: shingles(t, 5) for i, t in enumerate(texts)}
    assert drop_similar(docs).count() == len(set(grouped(sets, 80).values()))


def repeated_lines(texts) -> dict:
    """Each line that an earlier one resembles, with all of those, by comparing all pairs."""
    lines = {(i * 3, j): shingles(line, 1) for i, t in enumerate(texts) if t is not None for j, line in enumerate(t.split("\n"))}
    lines = {k: s for k, s in lines.items() if s}
    found = {b: {a for a in lines if a < b and 100 * len(lines[a] & lines[b]) >= 80 * len(lines[a] | lines[b])} for b in lines}
    return {b: earlier for b, earlier in found.items() if earlier}


def passage_words(texts: dict) -> set:
    """(key, word number) of all words in runs of MIN_WORDS words that several texts have, by comparing all runs."""
    words = {k: WORD.findall(t or "") for k, t in texts.items()}
    holders: dict = {}
    for k, w in words.items():
        for i in range(len(w) - MIN_WORDS + 1):
            holders.setdefault(tuple(w[i : i + MIN_WORDS]), set()).add(k)
    return {(k, j) for k, w in words.items() for i in range(len(w) - MIN_WORDS + 1) if len(holders[tuple(w[i : i + MIN_WORDS])]) > 1 for j in range(i, i + MIN_WORDS)}


def test_shared_passages(docs, texts):
    found = {(r.doc_id, j) for r in shared_passages(docs).collect() for j in range(r.start, r.stop)}
    assert found == passage_words({i * 3: t for i, t in enumerate(texts)})


def test_passages_among_many_variants_and_repeats(spark):
    """A notice that many texts have with other words after it, and a passage repeated often inside one text."""
    draw = random.Random(4)

    def some(n: int) -> str:
        return " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))

    notice, cycle = some(32), some(7)
    texts = [f"{some(20)} {notice} {some(40)}" for _ in range(300)]
    for _ in range(20):  # pairs that share 20 words and the notice after them
        lead = some(20)
        texts += [f"{some(10)} {lead} {notice} {some(40)}" for _ in range(2)]
    texts += [" ".join([some(9), *[cycle] * 60, some(9)]), " ".join([some(5), *[cycle] * 40])]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, j) for r in shared_passages(table).collect() for j in range(r.start, r.stop)}
    assert found == passage_words(dict(enumerate(texts)))


def test_repeated_rows_of_a_near_copy_leave_one(spark):
    words = " ".join(f"w{i}" for i in range(60))
    rows = [(None, words, "a"), (None, words, "a"), (None, words, "b"), (2, words + " more", "c"), (3, "", "d"), (3, "", "d"), (4, None, "e"), (5, "alone here", "f"), (5, "alone here", "f")]
    kept = drop_similar(spark.createDataFrame(rows, "doc_id long, text string, order string"))
    assert kept.columns == ["doc_id", "text", "order"]
    got = sorted(((r.doc_id, r.order) for r in kept.collect()), key=str)
    assert [r for r in got if r[0]] == [(3, "d"), (3, "d"), (4, "e"), (5, "f")]
    assert len(got) == 5 and got[-1][0] is None
