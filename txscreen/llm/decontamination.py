"""Finds passages of benchmark items in documents.

Each benchmark item is cut into windows of ten words. A document that holds a
window holds all its words, so it is enough to look for the window's rarest
word: the windows are ordered by how many documents use their words, and only
that one-word prefix enters the join. At each place where the rarest word
occurs, the window must fit between the document's ends (length and position
bounds), and its words are then compared one by one.

Benchmarks are far smaller than the corpus. They are taken in blocks of
bounded size, and each block is sent to all tasks, so the documents are never
shuffled and no common word can overload a task. The hits of a block are stored
before the next one is sent, so a larger benchmark takes longer but no more memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txscreen.llm.words import plain_words
from txscreen.session import new_run_dir
from txscreen.sources.tables import read_table

WINDOW = 10
# Characters of benchmark text that are handed to every task at once.
BLOCK_CHARS = 5_000_000

Index = dict[bytes, list[tuple[int, tuple[bytes, ...], str]]]


def item_windows(text: bytes, size: int = WINDOW) -> set[tuple[bytes, ...]]:
    """All runs of ``size`` words; a shorter text with words is one window."""
    words = plain_words(text)
    if not words:
        return set()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


def _document_counts(docs: DataFrame, vocabulary: set[bytes], text_col: str) -> dict[bytes, int]:
    """In how many documents each word of the vocabulary occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = defaultdict(int)
        for batch in batches:
            for text in batch.column(0):
                for word in shared.value.intersection(plain_words(text.as_py() or b"")):
                    counts[word] += 1
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(counts), pa.binary()), "n": pa.array(list(counts.values()), pa.int64())})

    texts = docs.select(F.col(text_col).cast("binary"))
    rows = texts.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {bytes(r.word): r.n for r in rows}


def _prefix_index(docs: DataFrame, items: list[tuple[str, bytes]], text_col: str) -> Index:
    """The windows by their rarest word, with that word's place in the window.
    Windows with a word that no document uses cannot occur and are left out."""
    windows = {(window, item) for item, text in items for window in item_windows(text)}
    counts = _document_counts(docs, {word for window, _ in windows for word in window}, text_col)
    index: Index = defaultdict(list)
    for window, item in windows:
        place = min(range(len(window)), key=lambda i: (counts.get(window[i], 0), window[i], i))
        if counts.get(window[place]):
            index[window[place]].append((place, window, item))
    return dict(index)


def _find(words: list[bytes], index: Index) -> list[tuple[int, int, str]]:
    """(start, stop, item) of every window in the words; touching hits of one item are joined."""
    found = defaultdict(list)
    for i, word in enumerate(words):
        if word in index:
            for place, window, item in index[word]:
                start = i - place
                if start >= 0 and start + len(window) <= len(words) and tuple(words[start : start + len(window)]) == window:
                    found[item].append((start, start + len(window)))
    hits = []
    for item, spans in found.items():
        spans.sort()
        start, stop = spans[0]
        for a, b in spans[1:]:
            if a > stop:
                hits.append((start, stop, item))
                start = a
            stop = max(stop, b)
        hits.append((start, stop, item))
    return hits


def find_items(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """Every document with its word count and the benchmark passages in it.

    benchmark: (item_id, text). Returns the input row as ``row``, n_words, and
    hits: word spans with the item they belong to. Null texts have no words,
    rows that repeat are treated alike, and items without words or without an
    id are never found."""
    items = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text")
    )
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    found = docs.select(
        F.struct("*").alias("row"),
        F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast("array<struct<start:int, stop:int, item:string>>").alias("hits"),
    )
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == k).collect()
        index = _prefix_index(docs, [(r.item, bytes(r.text)) for r in block], text_col)
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, hits = [], []
                texts = pc.struct_field(batch.column("row"), text_col).cast(pa.large_binary())
                for text, before in zip(texts, batch.column("hits"), strict=True):
                    words = plain_words(text.as_py() or b"")
                    counts.append(len(words))
                    hits.append(before.as_py() + [dict(zip(("start", "stop", "item"), h, strict=True)) for h in _find(words, shared.value)])
                columns = [batch.column("row"), pa.array(counts, pa.int64()), pa.array(hits, batch.schema.field("hits").type)]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "n_words", "hits"])

        found = found.mapInArrow(search, found.schema)
        if k + 1 < blocks:
            path = new_run_dir(docs.sparkSession, "benchmark-hits")
            found.write.parquet(path)
            found = docs.sparkSession.read.schema(found.schema).parquet(path)
            shared.unpersist()
    return found


def words_in_spans(spans: Column) -> Column:
    """How many words the (start, stop) spans cover; overlaps count once."""
    return F.aggregate(
        F.array_sort(F.transform(spans, lambda h: F.struct(h["start"].alias("start"), h["stop"].alias("stop")))),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda a, h: F.struct(
            F.greatest(a["end"], h["stop"]).alias("end"),
            (a["words"] + F.greatest(F.lit(0), h["stop"] - F.greatest(h["start"], a["end"]))).alias("words"),
        ),
        lambda a: a["words"].cast("long"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents without any benchmark passage, with their columns as they were."""
    return find_items(docs, benchmark, text_col).where(F.size("hits") == 0).select("row.*")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    items = F.array_sort(F.array_distinct("hits.item"))
    return find_items(docs, read_table(spark, data_dir, "benchmark")).select(
        "row.doc_id",
        "n_words",
        words_in_spans(F.col("hits")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
