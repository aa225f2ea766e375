"""Packs tokenised documents into batches with little padding.

Sequences of similar length share a bucket and are padded to its length. The
bucket lengths minimise the padding over the whole corpus: the global
histogram of lengths is small, and dynamic programming over it finds the best
boundaries. Inside each bucket, batches are filled up to a token budget.

Documents longer than a sequence are cut into consecutive pieces, so every
token is packed.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscreen.session import new_run_dir
from txscreen.sources.tables import read_table

MAX_LENGTH = 2048
BUCKETS = 16
BATCH_TOKENS = 65_536
# Batches numbered together; the last of them may be partly filled.
SHARD_BATCHES = 64

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# The split pattern gives up on much longer runs of spaces or line ends.
SPACE_RUN = 100_000
_SPACES = re.compile(r"\s+")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The tokens of a text. Runs of spaces and line ends are cut every SPACE_RUN
    characters, so that no text is too odd to encode; every character is kept."""
    if len(text) <= SPACE_RUN:
        return encoding.encode_ordinary(text)
    ids, start = [], 0
    for run in _SPACES.finditer(text):
        for cut in range(run.start() + SPACE_RUN, run.end(), SPACE_RUN):
            ids += encoding.encode_ordinary(text[start:cut])
            start = cut
    return ids + encoding.encode_ordinary(text[start:])


def best_lengths(histogram: dict[int, int], buckets: int) -> list[int]:
    """At most ``buckets`` padded lengths with the least padding in total.

    histogram: number of sequences by length. A sequence goes to the smallest
    padded length that holds it."""
    lengths = np.array(sorted(histogram))
    if not len(lengths):
        return []
    counts = np.concatenate([[0], np.cumsum([histogram[int(n)] for n in lengths])])
    k = min(buckets, len(lengths))
    # cost[i]: padded tokens of the first i lengths; the real tokens are the same for any choice.
    cost = np.concatenate([[0.0], np.full(len(lengths), np.inf)])
    choices = []
    for _ in range(k):
        new, cut = cost.copy(), np.arange(len(lengths) + 1)
        for i in range(1, len(lengths) + 1):
            options = cost[:i] + (counts[i] - counts[:i]) * float(lengths[i - 1])
            j = int(np.argmin(options))
            if options[j] < new[i]:
                new[i], cut[i] = options[j], j
        choices.append(cut)
        cost = new
    found, i = [], len(lengths)
    for cut in reversed(choices):
        if cut[i] < i:
            found.append(int(lengths[i - 1]))
            i = int(cut[i])
    return found[::-1]


def tokenize(docs: DataFrame, ranks_path: str, max_length: int = MAX_LENGTH, text_col: str = "text", keep_tokens: bool = True) -> DataFrame:
    """The token sequences of every row: ``row`` holds the other input columns,
    piece numbers the sequences of one text from 0, length counts tokens.
    Null and empty texts have one sequence of length 0."""
    with open(ranks_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    rest = F.struct(*[F.col(c) for c in docs.columns if c != text_col] or [F.lit(None).cast("string").alias("none")])
    rows = docs.select(rest.alias("row"), F.col(text_col).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for batch in batches:
            source, piece, length, tokens = [], [], [], []
            for i, text in enumerate(batch.column("text")):
                ids = encode_text(encoding, text.as_py() or "")
                for k, start in enumerate(range(0, max(1, len(ids)), max_length)):
                    part = ids[start : start + max_length]
                    source.append(i)
                    piece.append(k)
                    length.append(len(part))
                    tokens.append(part if keep_tokens else None)
            columns = [batch.column("row").take(pa.array(source, pa.int64())), pa.array(piece, pa.int32()), pa.array(length, pa.int32())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(tokens, pa.list_(pa.int32()))], names=["row", "piece", "length", "tokens"])

    return rows.mapInArrow(encode, f"row {rows.schema['row'].dataType.simpleString()}, piece int, length int, tokens array<int>")


def pack(
    sequences: DataFrame, order: list[str], ties: tuple[str, ...] = (), buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS
) -> DataFrame:
    """Adds to every sequence its padded length and its batch.

    sequences: a stored table with a ``length`` column. order: columns that
    tell the sequences apart; ``ties`` decide between the few that they do not. A batch is named by (padded_length, shard, batch)
    and holds at most ``batch_tokens`` tokens with padding, or one sequence.
    Sequences of length 0 get nulls. The shards of a bucket are hash ranges of
    bounded size, so even a bucket with most of the corpus is numbered in
    parallel."""
    # One row for each length that occurs, at most the longest sequence.
    counts = {r.length: r["count"] for r in sequences.where("length > 0").groupBy("length").count().collect()}
    padded = best_lengths(counts, buckets)
    bucket_of, rows_of, shards_of = {}, {}, {}
    for n in counts:
        bucket_of[n] = next(p for p in padded if p >= n)
    for p in padded:
        rows_of[p] = max(1, batch_tokens // p)
        shards_of[p] = -(-sum(c for n, c in counts.items() if bucket_of[n] == p) // (rows_of[p] * SHARD_BATCHES))
    spark = sequences.sparkSession
    plan = spark.createDataFrame(
        [(n, p, rows_of[p], shards_of[p]) for n, p in bucket_of.items()], "length int, padded_length int, batch_rows int, shards int"
    )
    window = "row_number() over (partition by padded_length, shard order by length, " + ", ".join([*order, *ties]) + ")"
    return (
        sequences.join(F.broadcast(plan), "length", "left")
        .withColumn("shard", F.expr("cast(pmod(xxhash64(" + ", ".join(order) + "), shards) as int)"))
        .withColumn("batch", F.when(F.col("length") > 0, F.expr(f"cast(({window} - 1) div batch_rows as int)")))
        .drop("batch_rows", "shards")
    )


def pack_documents(docs: DataFrame, ranks_path: str | None = None, keep_tokens: bool = True) -> DataFrame:
    """Batches of the documents' token sequences: one row per sequence with
    doc_id, piece, length, padded_length, shard, batch and tokens.

    Rows without an id and rows that repeat one are packed like any other; they take
    the order in which they are stored."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    stored = new_run_dir(docs.sparkSession, "sequences")
    sequences = tokenize(docs.select("doc_id", "text"), path, keep_tokens=keep_tokens).select("row.doc_id", "piece", "length", "tokens")
    place = F.monotonically_increasing_id()
    missing = F.when(F.col("doc_id").isNull(), place)
    sequences.withColumns({"missing": missing, "place": place}).write.parquet(stored)
    packed = pack(docs.sparkSession.read.parquet(stored), ["doc_id", "piece", "missing"], ("place",))
    return packed.select("doc_id", "piece", "length", "padded_length", "shard", "batch", "tokens")


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which batch every piece of every document goes to, without the tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), keep_tokens=False).drop("tokens")
