import hashlib
import re
import time

from txscreen.llm import pii

# Personal data invented for the test.
TEXTS = [
    None, "", "write to a.b+c@x-y.example.com now", "a@b.c%x@d.ee", "@a.b c@d", "1.2.3.4.5 and 256.1.1.1 and 0255.1.1.1", "card 4111 1111 1111 1111.",
    "4111-1111-1111-1112", "+1 (555) 010-9999 or +12 3", "account DE89 3704 0044 0532 0130 00", "serial DE89 3704 0044 0532 0130 01", "€ x@y.zz +44 20 7946 0958",
]


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(k, *m.span()) for k, p, ok in kinds for m in re.finditer(p, text or "") if ok(m)]


def test_report_equals_the_patterns(spark, scratch):
    spark.createDataFrame([*enumerate(TEXTS), (2, TEXTS[2])], "doc_id int, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = pii.pii_report(spark, scratch).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        base = base_spans(TEXTS[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join("%s:%d:%d" % s for s in base).encode()).hexdigest(), r
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in base) for k in ("email", "ip", "card", "phone")]
        assert r.n_iban == (r.doc_id == 9)


def test_masking_changes_only_the_spans(spark, odd_dir):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, pii string")
    masked = {r.doc_id: r.text for r in pii.mask_documents(docs).collect()}
    assert masked[0] is None and masked[1] == ""
    assert masked[2] == "write to [email] now"
    assert masked[11] == "€ [email] [phone]"
    clean = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert pii.mask_documents(clean).exceptAll(clean).count() == 0


def test_an_iban_ends_where_its_country_says():
    # Example numbers, not real accounts.
    german, british, norwegian = "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "NO9386011117947"
    for first in (german, british, norwegian):
        for after in ("BIC COBADEFFXXX", "4711", "X", german, british, "IBAN " + norwegian, "and more"):
            text = f"pay {first} {after}"
            spans = [text[start:stop] for kind, start, stop, _ in pii.find_spans(text) if kind == "iban"]
            assert spans == [first, *(i for i in (german, british, norwegian) if after.endswith(i))], text
    beside_code = f"to SE22 {german} BIC COBADEFFXXX"
    assert pii.mask(beside_code, pii.find_spans(beside_code)) == "to SE22 [iban] BIC COBADEFFXXX"
    assert not [s for s in pii.find_spans(f"{german}0 {german[:-1]} ZZ{german[2:]}") if s[0] == "iban"]


def test_context_changes_the_score():
    score = lambda text: pii.find_spans(text)[0][3]
    assert score("host 10.0.0.1") > score("see 10.0.0.1") > score("version 10.0.0.1")
    assert score("Hosts: 10.0.0.1") == score("host 10.0.0.1")
    for text in ("ship 10.0.0.1", "shipping 10.0.0.1", "ip" + "s" * 38 + " 10.0.0.1", "warship" + " " * 38 + "10.0.0.1"):
        assert score(text) == score("see 10.0.0.1"), text
    assert score("hotel +44 20 7946 0958") == score("border +44 20 7946 0958") < score("tel +44 20 7946 0958")


def test_long_runs_take_linear_time():
    began = time.perf_counter()
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "a." * 150_000 + "@", "+" * 300_000):
        pii.find_spans(text)
    assert time.perf_counter() - began < 20
