import random

import pytest

SCHEMA = "doc_id bigint, text string, kept string, hits int"
WORDS = "river stone apple wind house green paper night small music cloud table white field drink voice".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed", ","]) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up texts: null, empty, blank, very long, repeated and with unusual spaces."""
    rng = random.Random(7)
    base, line = prose(rng, 120), "Copyright notice: " + prose(rng, 45)
    texts = [None, "", " \n\t ", "one", "a\x0bb\x1cc d é É", prose(rng, 60_000), "x" * 200_000, "5" * 30_000]
    texts += [base, base, base.replace("river", "lake", 1), base.upper(), line + "\n" + prose(rng, 50), prose(rng, 30) + "\n" + line, line + "\n" + line]
    texts += ["ab " * 400, *(prose(rng, rng.randint(1, 90)) for _ in range(20))]
    rows = [(i, t, "extra", i) for i, t in enumerate(texts)]
    return [*rows, rows[9], (None, "text without an id", None, None)]


@pytest.fixture()
def odd_dir(spark, odd_rows, scratch):
    """A folder with the odd rows as ``documents``."""
    spark.createDataFrame(odd_rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    return scratch


@pytest.fixture()
def empty_docs(spark):
    return spark.createDataFrame([], SCHEMA)
