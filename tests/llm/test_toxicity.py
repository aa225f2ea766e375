import random
from collections import Counter

from txscreen.llm import toxicity

from .conftest import prose


def labelled(n, seed):
    """Made-up texts: grade 1 has one harsh word, grade 2 has several."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        grade = rng.choice([0, 0, 0, 1, 2])
        words = prose(rng, rng.randint(20, 80)).split() + rng.choices(["zilch", "grot", "blarg"], k=(0, 1, 6)[grade])
        rng.shuffle(words)
        rows.append((grade, " ".join(words)))
    return rows


def count(rows):
    return [(g, Counter(toxicity.plain_words(t.encode()))) for g, t in rows]


def test_held_out_grades(spark):
    model = toxicity.fit(count(labelled(600, 1)))
    assert list(model.thresholds) == sorted(model.thresholds) and len(model.thresholds) == 2
    rows = labelled(300, 2)
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id int, text string")
    got = {r.row.doc_id: r for r in toxicity.grade_documents(docs, model).collect()}
    assert sum(got[i].grade == g for i, (g, _) in enumerate(rows)) > 0.95 * len(rows)
    assert all(0 <= r.severity <= 2 for r in got.values())


def test_insults_are_found_by_their_stem_whatever_the_ending():
    """Made-up insults: each ending occurs in few texts, the stem in all toxic ones."""
    rng = random.Random(5)
    endings = [a + b for a in "aeiouy" for b in "bcdfghklmnprstvwxz"]

    def texts(n):
        for i in range(n):
            insults = [f"zörgl{rng.choice(endings)}" for _ in range(3 * (i % 5 == 0))]
            yield int(i % 5 == 0), " ".join([prose(rng, rng.randint(20, 80)), *insults])

    model = toxicity.fit(toxicity.severity_grades(count(texts(600))))
    for toxic, text in texts(300):
        assert (model.chances(toxicity.plain_words(text.encode()))[0] >= 0.5) == toxic, text


def test_odd_rows_are_clean(spark, odd_dir, odd_rows):
    spark.createDataFrame([(None, 1), (3, None), (4, 0), (99, 1)], "doc_id bigint, toxic int").write.parquet(f"{odd_dir}/labels.parquet")
    rows = toxicity.toxicity_report(spark, odd_dir).collect()
    assert len(rows) == len(odd_rows) and not any(r.toxic for r in rows)
