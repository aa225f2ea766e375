import hashlib
import re

from txscreen.llm import decontamination

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_report_equals_a_search_for_every_window(spark, odd_dir, odd_rows, monkeypatch):
    passage = " ".join(odd_rows[8][1].upper().split()[20:45])
    items = [("b", passage), ("a", passage), ("c", "one"), ("d", ""), ("e", None), (None, "one"), ("f", "words that no document uses at all")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{odd_dir}/benchmark.parquet")
    windows = {}
    for item, text in items:
        w = words_of(text)
        for k in range(max(1, len(w) - 9) if w and item else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(item)
    want = []
    for doc_id, text, *_ in odd_rows:
        w, inside, found = words_of(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    inside |= set(range(k, k + n))
                    found |= windows[tuple(w[k : k + n])]
        want.append((doc_id, len(w), len(inside), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(inside)))
    for chars in (decontamination.BLOCK_CHARS, 60):  # one block, and several
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", chars)
        got = [tuple(r) for r in decontamination.contamination_report(spark, odd_dir).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)


def test_clean_documents_stay_as_they_are(spark, odd_dir, odd_rows):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    none = spark.createDataFrame([], "item_id string, text string")
    assert decontamination.drop_contaminated(docs, none).exceptAll(docs).count() == 0
    one = spark.createDataFrame([("c", "One!")], "item_id string, text string")
    kept = decontamination.drop_contaminated(docs, one)
    assert kept.columns == docs.columns and kept.count() == len(odd_rows) - 1
