import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from txscreen.llm import exact_copies


def content(text):
    return (text or "").translate({ord(c): None for c in " \t\n\x0b\f\r"})


def plainly_grouped(rows):
    """(keep_id, group_size, kept) of every id, from a dictionary of contents."""
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[content(text)].append((-len(text or ""), i is None, i if i is not None else 0, i))
    kept = {c: min(members)[3] for c, members in groups.items()}
    return {i: (kept[content(t)], len(groups[content(t)]), kept[content(t)] == i) for i, t, *_ in rows}


def with_copies(rows):
    """Adds a text that fills most of the table, in several spacings."""
    rng = random.Random(4)
    return [*rows, *((i, "the same" + rng.choice(["", " "]) + " text" + rng.choice(["", "\n"]), None, None) for i in range(100, 1500))]


def weak(c):
    """A digest that many different contents share."""
    return F.substring(F.sha2(c, 256), 1, 1)


@pytest.mark.parametrize("digest", [exact_copies._sha256, weak])
def test_groups_equal_a_dictionary_of_contents(spark, odd_rows, digest):
    rows = with_copies(odd_rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, digest string, id int").repartition(40)
    got = exact_copies.copy_groups(docs, digest=digest).collect()
    assert len(got) == len(rows)
    assert {r.id: (r.keep_id, r.group_size, r.kept) for r in got} == plainly_grouped(rows)


def test_report_names_the_content(spark, odd_dir, odd_rows):
    got = {r.doc_id: r.text_sha256 for r in exact_copies.exact_copy_report(spark, odd_dir).collect()}
    assert got == {i: hashlib.sha256(content(t).encode()).hexdigest() for i, t, *_ in odd_rows}


def test_one_row_of_each_text_stays_without_usable_ids(spark):
    rows = [(None, "a b"), (None, "ab"), (1, "ab"), (2, "x"), (2, "y"), (2, "x"), (None, None), (None, " "), (3, "")]
    left = exact_copies.drop_copies(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted(map(tuple, left), key=str) == sorted([(None, "a b"), (2, "x"), (2, "y"), (None, " ")], key=str)


def test_empty_table(spark, empty_docs):
    assert exact_copies.copy_groups(empty_docs).count() == 0
    assert exact_copies.drop_copies(empty_docs).columns == empty_docs.columns
