import hashlib
import random
from collections import Counter

import pytest

from txscreen.llm import repeated_passages
from txscreen.llm.suffix_automaton import SuffixAutomaton


def without_repeats(texts):
    """(key, number of words, number removed, remaining text), from a count of every window."""
    texts = [(i, (t or "").encode().split()) for i, t in texts]
    runs = Counter(tuple(w[k : k + 35]) for _, w in texts for k in range(len(w) - 34))
    want = []
    for key, words in texts:
        gone = {k + j for k in range(len(words) - 34) if runs[tuple(words[k : k + 35])] > 1 for j in range(35)}
        want.append((key, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(want, key=str)


def test_report_equals_a_count_of_every_window(spark, odd_dir, odd_rows):
    want = [(i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, n, gone, kept in without_repeats([r[:2] for r in odd_rows])]
    got = [tuple(r) for r in repeated_passages.repeated_passage_report(spark, odd_dir).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(g[2] > 0 for g in got) > 5


@pytest.mark.parametrize("shard_passages", [0, 3, 1000])
def test_common_and_rare_anchors_give_the_same_result(spark, shard_passages):
    """Passages cut from one made-up text at random places, between words of their own."""
    rng = random.Random(5)
    shared = [rng.choice("abcdefghij") + rng.choice("klmnop") for _ in range(400)]
    texts = []
    for i in range(80):
        start, size = rng.randrange(380), rng.randint(20, 70)
        texts.append(" ".join([*(f"{i}.{k}" for k in range(rng.randint(0, 40))), *shared[start : start + size], f"end{i}"]))
    texts += ["a b c " * 30, "x " * 34, "y " * 35, "z " * 36]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = repeated_passages.drop_repeats(docs, shard_passages=shard_passages).collect()
    assert sorted(((r.row.doc_id, r.n_words, r.n_removed, r.text) for r in rows), key=str) == without_repeats(enumerate(texts))


def test_matching_statistics_equal_a_search():
    rng = random.Random(2)
    for _ in range(300):
        passages = [([rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(1, 12))], rng.choice([1, 1, 2])) for _ in range(rng.randint(1, 4))]
        words = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(15)]
        times = Counter()
        for passage, n in passages:
            for start in range(len(passage)):
                for stop in range(start + 1, len(passage) + 1):
                    times[tuple(passage[start:stop])] += n
        want = [max(n for n in range(stop + 1) if n == 0 or times[tuple(words[stop - n : stop])] > 1) for stop in range(1, 16)]
        assert SuffixAutomaton(passages).matching_statistics(words) == want


def test_an_empty_table_stays_empty(empty_docs):
    assert repeated_passages.drop_repeats(empty_docs).count() == 0
