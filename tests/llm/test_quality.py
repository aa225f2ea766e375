import re
from collections import Counter

from txscreen.llm import quality


def measures(text):
    words = re.findall("[^\x20\x09-\x0D]+", text or "")
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    inside = {i + k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_report_equals_a_plain_count(spark, odd_dir, odd_rows):
    got = Counter(tuple(r)[:6] for r in quality.quality_report(spark, odd_dir).collect())
    assert got == Counter((i, *measures(t)) for i, t, *_ in odd_rows)


def test_verdicts_equal_the_plain_rules(spark, odd_dir, odd_rows):
    def verdict(text):
        words, chars, symbols, repeated_lines, repeated = measures(text)
        failed = words < 20 or 100 * repeated > 30 * words
        lines = sum(bool(re.search("[^\x20\x09-\x0D]", x)) for x in (text or "").split("\n"))
        return failed, not failed and symbols * 4 <= words and repeated_lines * 2 <= lines and 2 * words <= chars <= 20 * words

    got = Counter((r.doc_id, r.base_failed, r.kept) for r in quality.quality_report(spark, odd_dir).collect())
    assert got == Counter((i, *verdict(t)) for i, t, *_ in odd_rows)


def test_rules_keep_prose_and_reject_markup(spark, odd_dir, odd_rows):
    kept = {r.doc_id for r in quality.quality_report(spark, odd_dir).where("kept").collect()}
    assert {5, 8, 9, 10} <= kept
    assert not kept & {0, 1, 2, 3, 15}
    docs = spark.createDataFrame([(1, "## | <b> $$ %% ** " * 20 + "some words " * 3)], "doc_id int, text string")
    assert quality.keep_good(docs).count() == 0


def test_order_of_rules_does_not_change_the_result(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    forward, backward = quality.keep_good(docs), quality.keep_good(docs, quality.RULES[::-1])
    assert forward.columns == docs.columns
    assert forward.exceptAll(backward).count() == backward.exceptAll(forward).count() == 0


def test_an_empty_table_stays_empty(empty_docs):
    assert quality.keep_good(empty_docs).count() == 0
