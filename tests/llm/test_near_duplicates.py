import random

import numpy as np
import pytest

from txscreen.llm import near_duplicates

from .conftest import prose


def shingles(text, size):
    words = (text or "").encode().lower().split()
    n = min(size, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()


def groups(texts, size):
    """Smallest reachable id of every text, by comparing all pairs."""
    sets = {i: shingles(t, size) for i, t in texts.items()}
    above = {i: i for i in texts}

    def root(i):
        while above[i] != i:
            i = above[i]
        return i

    for a in texts:
        for b in texts:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                x, y = sorted((root(a), root(b)))
                above[y] = x
    return {i: (len(sets[i]), root(i)) for i in texts}


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_a_comparison_of_all_pairs(spark, odd_rows, size):
    rng = random.Random(5)
    texts = {i: t for i, t, *_ in odd_rows if i is not None}
    base = [f"{w}{i}" for i, w in enumerate(prose(rng, 80).split())]
    for i in range(100, 700):  # more than one block of copies with zero to twelve changed words
        words = list(base)
        for place in rng.sample(range(len(base)), rng.randint(0, 12)):
            words[place] = rng.choice(["changed", f"new{i}"])
        texts[i] = " ".join(words)
    docs = spark.createDataFrame([*texts.items(), (8, texts[8])], "doc_id int, text string")
    want = groups(texts, size)
    rows = near_duplicates.duplicate_groups(docs, size).collect()
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_pages_of_one_template_are_told_apart_before_sets_are_read(spark, monkeypatch):
    """Made-up pages that have half their words from one template, and copies of a few."""
    rng = random.Random(9)
    template = [f"menu{i}" for i in range(60)]
    texts = {i: " ".join(template + [f"w{rng.randint(0, 10**9)}" for _ in range(60)]) for i in range(1500)}
    texts |= {2000 + i: texts[i] + " more" for i in range(40)}
    seen, join = [], near_duplicates._with_sets
    monkeypatch.setattr(near_duplicates, "_with_sets", lambda members, *rest: seen.append(members.count()) or join(members, *rest))
    for block in (near_duplicates.KEY_BLOCK, 2):  # one block of each key, and several
        monkeypatch.setattr(near_duplicates, "KEY_BLOCK", block)
        got = {r.doc_id: r.component_id for r in near_duplicates.duplicate_groups(spark.createDataFrame([*texts.items()], "doc_id int, text string"), 2).collect()}
        assert got == {i: i - 2000 if i >= 2000 else i for i in texts}
    assert seen == [80, 80]


def test_estimate_is_close_to_the_similarity():
    rng = np.random.default_rng(2)
    numbers = rng.integers(0, 2**63, 3000).astype(np.uint64)
    for shared in (0, 500, 900):
        a, b = numbers[:1000], numbers[1000 - shared : 2000 - shared]
        bits = [np.frombuffer(near_duplicates.pack_low_bits(near_duplicates.signature(s)), np.uint64)[None] for s in (a, b)]
        assert abs(near_duplicates.estimated_similarity(*bits)[0, 0] - shared / (2000 - shared)) < 0.2


def test_rows_without_id_and_empty_tables(spark, empty_docs):
    assert near_duplicates.keep_first(empty_docs).count() == 0
    docs = spark.createDataFrame([(None, "some words here"), (None, None), (4, "")], "doc_id int, text string")
    assert near_duplicates.keep_first(docs).count() == 3


def test_repeated_and_missing_ids_lose_no_text_and_leave_no_copy(spark):
    rows = [(2, "text x"), (2, "text y"), (1, "text x"), (None, "text z"), (None, "text z"), (None, None)]
    left = near_duplicates.keep_first(spark.createDataFrame(rows, "doc_id int, text string"))
    assert left.columns == ["doc_id", "text"]
    assert sorted(str(r.text) for r in left.collect()) == ["None", "text x", "text y", "text z"]
