import hashlib
import random
import re

from txscreen.llm import secrets
from txscreen.llm.automaton import Automaton

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def base_spans(text):
    text = text or ""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


def made_up_texts():
    """Credentials invented for the test, some without a name in front."""
    rng = random.Random(3)
    code = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    texts = [f"the password={code(18)} is old" for _ in range(60)] + [f"€ token: '{code(40)}'" for _ in range(20)]
    texts += ["uncommonlylongwords andothersofthatkind " * 2 + "interrelationships" + w for w in "abcdefgh"]
    texts += ["password: token: abcdef", "secret=abc", "API_KEY = AKIA" + "Z9" * 9, "toKen=abcdefg", None, "", "a" * 100_000]
    return [*texts, f"it was {code(18)} before"], len(texts)


def test_base_spans_equal_the_patterns_and_formats_are_learned(spark, scratch):
    texts, hidden = made_up_texts()
    spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id int, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = secrets.secret_report(spark, scratch).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        base = base_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join("%s:%d:%d" % s for s in base).encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[0] == k for s in base) for k in ("assign", "access", "hex")]
        assert r.n_format == (r.doc_id == hidden), texts[r.doc_id]


def test_more_unnamed_credentials_than_words(spark):
    """Credentials invented for the test: one text lists thousands, and a second text repeats most of the list."""
    rng = random.Random(4)
    code = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(18))
    keys = [code() for _ in range(3000)]
    named = [f"the password={code()} is old" for _ in range(60)]
    words = [f"{w} uncommonlylongwords and interrelationships{w} or andothersofthatkind" for w in "abcdefgh"]
    texts = [*named, *words, "\n".join(keys), "see\n" + "\n".join(keys[5:])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.row.doc_id: sum(s.kind == "format" for s in r.secrets) for r in secrets.find_secrets(docs).collect()}
    # Plain numbers are no credentials.
    listed = [sum(not key.isdigit() for key in part) for part in (keys, keys[5:])]
    assert [found[i] for i in range(len(texts))] == [0] * (len(named) + len(words)) + listed


def test_automaton_prefers_unseen_strings_of_its_format():
    rng = random.Random(1)
    key = lambda: "KEY-" + "".join(rng.choice("0123456789") for _ in range(12))
    model = Automaton(key() for _ in range(300))
    assert len(model.states) < 30
    assert min(model.likelihood(key()) for _ in range(50)) > max(model.likelihood(x) for x in ("interoperability", "KEYKEYKEYKEYKEYK", "1234-KEY56789012"))


def test_an_empty_table_stays_empty(empty_docs):
    assert secrets.find_secrets(empty_docs).count() == 0
