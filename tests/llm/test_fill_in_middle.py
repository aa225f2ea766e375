import hashlib
import random
import re

import pytest

from txscreen.llm import fill_in_middle as fim


def plainly_cut(doc_id, text):
    """The expected row, from the list of all units."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    h = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(h[i : i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_a_cut_by_lists_and_can_be_undone(spark, odd_rows):
    rng = random.Random(3)
    texts = {i + 1000: "".join(rng.choice("ab Z9é.\n漢😀<PSM>") for _ in range(rng.randint(0, 300))) for i in range(300)}
    texts |= {2000: "has <P> inside", 2001: "<<P", 2002: "\n" * 5000}
    rows = [*odd_rows, *((i, t, None, None) for i, t in texts.items())]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, form string, output int")
    done = fim.fill_in_middle(docs)
    got = done.select("row", "units", "form", "prefix_chars", "middle_chars", "output", fim.restored_text(done.output, done.form).alias("restored")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[1:6] == plainly_cut(r.row.doc_id, r.row.text)
        assert r.restored == (r.row.text or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("chunk", [7, 1 << 20])
def test_every_position_of_a_long_text_is_found(monkeypatch, chunk):
    monkeypatch.setattr(fim, "_CHUNK", chunk)
    rng = random.Random(chunk)
    text = "".join(rng.choice(["word", "x", " ", "é", "7", "\n"]) for _ in range(30_000 if chunk > 7 else 3000))
    starts = [m.start() for m in re.finditer("[A-Za-z]+|[^A-Za-z]", text)]
    index = fim.UnitIndex(text)
    assert index.units == len(starts)
    wanted = [*range(0, len(starts), 37), len(starts) - 1]
    assert [index.position(i) for i in wanted] == [starts[i] for i in wanted]
    assert index.position(len(starts)) == len(text)


def test_report_covers_every_document(spark, odd_dir, odd_rows):
    got = fim.fill_in_middle_report(spark, odd_dir).collect()
    want = sorted((str(i), hashlib.sha256((t or "").encode()).hexdigest()) for i, t, *_ in odd_rows)
    assert sorted((str(r.doc_id), r.restored_sha256) for r in got) == want


def test_empty_table(spark, empty_docs):
    assert fim.fill_in_middle(empty_docs).count() == 0
