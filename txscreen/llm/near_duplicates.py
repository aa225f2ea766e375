"""Groups near-duplicate documents with b-bit MinHash signatures.

1. A document's set of word shingles gives 150 minima. Their low two bits are
   packed into 40 bytes; bands of five whole minima become band keys.
2. Documents with equal sets are one from here on. Sets that share a band key
   are candidates. Bit counts estimate their similarity, corrected for low bits
   that agree by chance, and likely pairs form loose groups. Only chains are
   returned, never all pairs. Pages that merely share a template fall apart here,
   before any full set is read.
3. Loose groups are compared in blocks of bounded size. Bit counts estimate the
   similarity of all pairs of a block at once. Likely pairs that no earlier link connects are confirmed on the
   full sets, and each block returns at most one link per document.
4. The links' connected components are the duplicate groups.

A pair at the limit of 0.8 shares none of its 30 bands with a chance of 7 in a
million, and its estimate lies five standard errors above the cut-off.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscreen.llm.words import hashed_texts, mix, numbers, window_hashes
from txscreen.operators.graph import connected_components
from txscreen.session import new_run_dir, shared_dir
from txscreen.sources.tables import read_table

SHINGLE_WORDS = 5
# Documents are linked from this similarity on, in percent.
SIMILARITY = 80
BANDS, BAND_ROWS = 30, 5
MINIMA = BANDS * BAND_ROWS
LOW_BITS = 2
# Estimates below this are not confirmed: the limit less five standard errors.
LEAST_ESTIMATE = SIMILARITY / 100 - 0.2
BLOCK = 256
# Sets under one band key are compared in blocks of this size, and keys with few sets many at a time.
KEY_BLOCK, FEW, ROWS_AT_ONCE = 1024, 16, 20_000

_FACTORS = (numbers(MINIMA, 5) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (numbers(MINIMA, 6) >> np.uint64(32)).astype(np.uint32)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words. A shorter text is
    one shingle, a text without words has none."""
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the hash functions."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(short), 4096):
        values = _FACTORS[:, None] * short[None, i : i + 4096] + _SHIFTS[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    return least


def pack_low_bits(minima: np.ndarray) -> bytes:
    """The low two bits of all minima, four to a byte, padded to whole 64-bit words."""
    low = np.zeros(-(-MINIMA // 32) * 32, dtype=np.uint8)
    low[:MINIMA] = minima & np.uint32(3)
    return (low[0::4] | low[1::4] << 2 | low[2::4] << 4 | low[3::4] << 6).tobytes()


def estimated_similarity(a: np.ndarray, b: np.ndarray, paired: bool = False) -> np.ndarray:
    """Similarity of every signature in a with every one in b (rows of 64-bit words),
    or, if ``paired``, of each with the one in its place."""
    differ = np.zeros(len(a) if paired else (len(a), len(b)), dtype=np.uint16)
    for word in range(a.shape[1]):
        x = a[:, word] ^ b[:, word] if paired else a[:, word, None] ^ b[None, :, word]
        differ += np.bitwise_count((x | x >> np.uint64(1)) & np.uint64(0x5555555555555555))
    chance = 1 / 2**LOW_BITS
    return ((1 - differ / MINIMA) - chance) / (1 - chance)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets reach the similarity limit."""
    if 100 * min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= SIMILARITY * (len(both) - shared)


def _fingerprints(docs: DataFrame, text_col: str, size: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands, bits): set_key names the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = numbers(BAND_ROWS, 7)
        for batch in batches:
            count, name, bands, bits = [], [], [], []
            for _, words, bounds in hashed_texts(batch.column("text"), fold_case=True):
                for i in range(len(bounds) - 1):
                    shingles = shingle_set(words[bounds[i] : bounds[i + 1]], size)
                    count.append(len(shingles))
                    if not len(shingles):
                        name.append(None), bands.append(None), bits.append(None)
                        continue
                    minima = signature(shingles)
                    rows = minima.astype(np.uint64).reshape(BANDS, BAND_ROWS)
                    sums = np.array([len(shingles), shingles.sum(), mix(shingles).sum()], dtype=np.uint64)
                    name.append(sums.tobytes())
                    bands.append(mix(mix((rows * keys).sum(axis=1)) + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
                    bits.append(pack_low_bits(minima))
            columns = [pa.array(count, pa.int64()), pa.array(name, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_shingles", "set_key", "bands", "bits"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>, bits binary")


def _with_sets(members: DataFrame, docs: DataFrame, text_col: str, size: int) -> DataFrame:
    """Adds the full shingle set of each member, read again from its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [
                shingle_set(words[bounds[i] : bounds[i + 1]], size).tobytes()
                for _, words, bounds in hashed_texts(batch.column("text"), fold_case=True)
                for i in range(len(bounds) - 1)
            ]
            yield batch.drop_columns(["text"]).append_column("shingles", pa.array(sets, pa.binary()))

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    joined = members.join(texts, "doc_id").select(*members.columns, "text")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in members.schema.fields)
    return joined.mapInArrow(run, f"{schema}, shingles binary")


def _likely_pairs(band: np.ndarray, block: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of likely pairs with equal bands, in rows sorted by band. Rows of two
    blocks are compared with the other block only."""
    starts = np.flatnonzero(np.concatenate([[True], band[1:] != band[:-1]]))
    sizes = np.diff(starts, append=len(band))
    few = np.repeat(sizes <= FEW, sizes)
    a, b = [], []
    for step in range(1, FEW):
        i = np.flatnonzero(few[:-step] & (band[:-step] == band[step:]) & (block[0] == block[-1]))
        i = i[estimated_similarity(bits[i], bits[i + step], paired=True) >= LEAST_ESTIMATE]
        a.append(i), b.append(i + step)
    crossing = block.min() != block.max()
    for start, size in zip(starts, sizes):
        if size > FEW or crossing:
            rows = np.arange(start, start + size)
            left = rows[block[rows] == block.min()] if crossing else rows
            right = rows[block[rows] != block.min()] if crossing else rows
            i, j = np.nonzero(estimated_similarity(bits[left], bits[right]) >= LEAST_ESTIMATE)
            a.append(left[i]), b.append(right[j])
    return np.concatenate(a), np.concatenate(b)


def _tie_candidates(table: pa.Table) -> pa.Table:
    """Ties every set to the first one that a chain of likely pairs leads to."""
    table = table.sort_by("band")
    ids, band, block = (table.column(c).to_numpy() for c in ("doc_id", "band", "block"))
    bits = np.frombuffer(b"".join(x.as_py() for x in table.column("bits")), dtype=np.uint64).reshape(len(ids), -1)
    a, b = _likely_pairs(band, block, bits)
    first, before = np.arange(len(ids)), None
    while before is None or (first != before).any():
        before = first.copy()
        least = np.minimum(first[a], first[b])
        np.minimum.at(first, a, least)
        np.minimum.at(first, b, least)
        first = first[first]
    tied = np.flatnonzero(first != np.arange(len(ids)))
    return pa.table({"src": pa.array(ids[tied], pa.int64()), "dst": pa.array(ids[first[tied]], pa.int64())})


def _compare_block(table: pa.Table) -> pa.Table:
    """Links that connect the similar documents of one pair of blocks."""
    ids = table.column("doc_id").to_numpy()
    block = table.column("block").to_numpy()
    sets = [np.frombuffer(x.as_py(), dtype=np.uint64) for x in table.column("shingles")]
    bits = np.frombuffer(b"".join(x.as_py() for x in table.column("bits")), dtype=np.uint64).reshape(len(ids), -1)
    # Two blocks are compared with each other only; each is compared with itself elsewhere.
    left = np.flatnonzero(block == block.min())
    right = left if block.min() == block.max() else np.flatnonzero(block != block.min())
    guess = estimated_similarity(bits[left], bits[right])
    if left is right:
        guess = np.triu(guess, 1)
    a, b = np.nonzero(guess >= LEAST_ESTIMATE)
    order = np.argsort(-guess[a, b], kind="stable")
    above = list(range(len(ids)))

    def root(i: int) -> int:
        while above[i] != i:
            above[i] = above[above[i]]
            i = above[i]
        return i

    links = []
    for i, j in zip(left[a[order]].tolist(), right[b[order]].tolist(), strict=True):
        x, y = root(i), root(j)
        if x != y and similar(sets[i], sets[j]):
            above[x] = y
            links.append((ids[i], ids[j]))
    return pa.table({"src": pa.array([s for s, _ in links], pa.int64()), "dst": pa.array([d for _, d in links], pa.int64())})


def duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest
    doc_id of its group) and kept (it is that smallest one).

    Texts are compared as sets of word runs, with A-Z in lower case. Null and
    empty texts are linked with nothing. Rows with the same doc_id get the same
    verdict; a row without a doc_id is kept unless its set equals another's."""
    spark = docs.sparkSession
    shared_dir(spark)
    path = new_run_dir(spark, "fingerprints")
    _fingerprints(docs, text_col, shingle_words).write.parquet(path)
    prints = spark.read.parquet(path)

    # Equal sets become one document, the smallest.
    named = prints.where(F.col("set_key").isNotNull() & F.col("doc_id").isNotNull())
    first = named.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    unique = named.select("doc_id", "bands").join(first.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    bits = named.select("doc_id", "bits").dropDuplicates(["doc_id"])

    banded = unique.select("doc_id", F.explode("bands").alias("band"))
    blocks = F.ceil(F.count(F.lit(1)) / KEY_BLOCK).cast("int").alias("blocks")
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n"), blocks).where("n > 1").drop("n")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    candidates = banded.join(shared, "band").withColumn("block", block).join(bits, "doc_id")
    # A key with many sets is a group of its own for each pair of blocks; the others share groups.
    shelves = prints.count() * BANDS // ROWS_AT_ONCE + 1
    shelf = F.when(F.col("blocks") > 1, F.col("band")).otherwise(F.pmod("band", F.lit(shelves)))
    dealt = candidates.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        shelf.alias("shelf"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "doc_id", "band", "block", "bits"
    )
    ties = dealt.groupBy("shelf", "low", "high").applyInArrow(_tie_candidates, "src bigint, dst bigint").distinct().checkpoint()
    tied = ties.select(F.col("src").alias("vertex")).union(ties.select("dst"))
    loose = connected_components(ties, tied).checkpoint()

    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    members = loose.select(
        F.col("vertex").alias("doc_id"),
        F.col("component").alias("loose"),
        blocks.alias("blocks"),
        F.pmod(F.xxhash64("vertex"), blocks).cast("int").alias("block"),
    )
    full = _with_sets(members.join(bits, "doc_id"), docs, text_col, shingle_words)
    paired = full.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "loose", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "doc_id", "block", "bits", "shingles"
    )
    links = paired.groupBy("loose", "low", "high").applyInArrow(_compare_block, "src bigint, dst bigint").checkpoint()
    linked = links.select(F.col("src").alias("vertex")).union(links.select("dst"))
    groups = connected_components(links, linked).select(F.col("vertex").alias("doc_id"), "component")
    by_set = first.join(groups, "doc_id", "left").select("set_key", F.coalesce("component", "doc_id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return prints.select("doc_id", "n_shingles", "set_key").join(by_set, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.col("component").isNull()).alias("kept")
    )


def keep_first(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each group of near duplicates, with its columns as they were.

    If ids are missing or repeated, the rows are stored with keys of their own first,
    so that no text is lost and no copy stays."""
    unclear = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    if unclear.isEmpty():
        dropped = duplicate_groups(docs, shingle_words).where(~F.col("kept")).select("doc_id")
        return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    path = new_run_dir(docs.sparkSession, "keyed-documents")
    docs.select(F.struct("*").alias("row"), "text", F.monotonically_increasing_id().alias("doc_id")).write.parquet(path)
    keyed = docs.sparkSession.read.parquet(path)
    dropped = duplicate_groups(keyed, shingle_words).where(~F.col("kept")).select("doc_id")
    return keyed.join(dropped, "doc_id", "left_anti").select("row.*")


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by two-word shingles."""
    return duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=2)
