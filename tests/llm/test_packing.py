import itertools
import os
import random
from collections import Counter

from txscreen.llm import packing


def padding(histogram, lengths):
    return sum(n * (min(p for p in lengths if p >= length) - length) for length, n in histogram.items())


def test_bucket_lengths_have_the_least_padding():
    rng = random.Random(4)
    for _ in range(30):
        histogram = {rng.randint(1, 50): rng.randint(1, 9) for _ in range(rng.randint(1, 10))}
        k = rng.randint(1, 6)
        lengths = sorted(histogram)
        best = min(padding(histogram, (*c, lengths[-1])) for c in itertools.combinations(lengths[:-1], min(k, len(lengths)) - 1))
        found = packing.best_lengths(histogram, k)
        assert len(found) <= k and padding(histogram, found) == best
    assert packing.best_lengths({}, 4) == []


def _decoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS_FILE), "rb") as f:
        return packing._encoding(f.read())


def test_every_token_is_packed_once(spark, odd_dir, odd_rows):
    rows = packing.pack_documents(spark.read.parquet(f"{odd_dir}/documents.parquet")).collect()
    encoding, pieces, batches = _decoder(), {}, {}
    for r in rows:
        pieces.setdefault((r.doc_id, r.piece), []).append(r.tokens)
        assert len(r.tokens) == r.length <= (r.padded_length or 0) or r.length == 0 and r.batch is None
        if r.length:
            batches.setdefault((r.padded_length, r.shard, r.batch), []).append(r.length)
    # Rows that repeat an id have the same text here, so each piece appears once per row.
    texts = Counter((i, t or "") for i, t, *_ in odd_rows)
    for (i, text), copies in texts.items():
        n = sum(1 for key in pieces if key[0] == i)
        assert all(len(pieces[i, k]) == copies and pieces[i, k] == [pieces[i, k][0]] * copies for k in range(n))
        assert encoding.decode([t for k in range(n) for t in pieces[i, k][0]]) == text
    assert {i for i, _ in pieces} == {i for i, _ in texts}
    assert all(len(b) * padded <= packing.BATCH_TOKENS for (padded, _, _), b in batches.items())


def test_very_long_runs_of_spaces_and_line_ends_are_encoded():
    encoding = _decoder()
    for text in ("a" + " " * 5_000_000 + "b", "\n" * 5_000_000, "word " * 30_000, " " * 100_001):
        assert encoding.decode(packing.encode_text(encoding, text)) == text
    assert packing.encode_text(encoding, "word " * 30_000) == encoding.encode_ordinary("word " * 30_000)


def test_an_empty_table_stays_empty(empty_docs):
    assert packing.pack_documents(empty_docs).count() == 0
