"""Removes passages that a corpus holds more than once.

A passage repeats if a run of 35 words also starts somewhere else. The search
takes two steps:

1. Of the 28 runs of eight words inside a long run, the one with the lowest
   hash is the long run's anchor. Equal runs have equal anchors, and
   neighbouring runs mostly share theirs, so a text has few. Anchors that occur
   once rule out all their runs.
2. The passages around one repeated anchor, at most 62 words each, form a shard.
   A suffix automaton of the shard gives the matching statistics of its passages:
   how long a run ending at each word occurs twice. Spans of 35 words or more
   are removed.

An anchor in a very common phrase has too many passages for one task. They are
counted instead: first whole passages, of which most are equal, then the long
runs of the different ones. Both counts are summed before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscreen.llm.suffix_automaton import SuffixAutomaton
from txscreen.llm.words import hashed_texts, window_hashes
from txscreen.session import new_run_dir
from txscreen.sources.tables import read_table

WINDOW = 35
ANCHOR = 8
# Passages of a shard. Anchors with more have their runs counted, with the same result.
SHARD_PASSAGES = 1000


def _slide(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``size`` neighbours."""
    reach = 1
    while 2 * reach <= size:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - (size - reach)], values[size - reach :]) if size > reach else values


def run_anchors(words: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all short runs, anchor of every long run)."""
    short = window_hashes(words, ANCHOR, seed=8)
    return short, _slide(short, window - ANCHOR + 1, np.minimum)


def anchor_counts(words: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The distinct anchors of a text and at how many places each stands."""
    if len(words) < window:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    short, anchors = run_anchors(words, window)
    size = window - ANCHOR + 1
    # A short run is an anchor if the largest anchor among the long runs around it is its own hash.
    edge = np.zeros(size - 1, np.uint64)
    around = _slide(np.concatenate([edge, anchors, edge]), size, np.maximum)
    return np.unique(short[around == short], return_counts=True)


def anchored_passages(anchors: np.ndarray, wanted: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """(first, last) long run of each passage around a wanted anchor. Every long
    run with such an anchor is in one passage. A passage has no more runs than an
    anchor can serve, also where a text repeats a few words over and over."""
    at = np.flatnonzero(np.isin(anchors, wanted))
    if not len(at):
        return at, at
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (anchors[at[1:]] != anchors[at[:-1]])
    begins = np.flatnonzero(new)
    new |= (np.arange(len(at)) - begins[np.cumsum(new) - 1]) % (window - ANCHOR + 1) == 0
    begins = np.flatnonzero(new)
    return at[begins], at[np.append(begins[1:], len(at)) - 1]


def repeated_parts(passages: dict[bytes, int], window: int = WINDOW) -> dict[bytes, list[tuple[int, int]]]:
    """The spans of each passage that repeated runs cover, ends exclusive.
    ``passages`` maps words joined by spaces to how often the passage occurs."""
    if 1 in passages.values():
        automaton = SuffixAutomaton((passage.split(b" "), times) for passage, times in passages.items())
    found = {}
    for passage, times in passages.items():
        spans: list[tuple[int, int]] = []
        if times > 1:
            spans.append((0, passage.count(b" ") + 1))
        else:
            for stop, length in enumerate(automaton.matching_statistics(passage.split(b" ")), start=1):
                if length >= window:
                    joined = spans and spans[-1][1] >= stop - length
                    spans.append((spans.pop()[0] if joined else stop - length, stop))
        found[passage] = spans
    return found


def _counted_spans(passages: DataFrame, window: int) -> DataFrame:
    """(text_key, start, stop) of repeated spans, found by counting passages and their runs."""
    keyed = passages.withColumn("passage_key", F.unhex(F.md5("passage")))
    different = keyed.groupBy("passage_key").agg(
        F.sum("copies").alias("n"), *[F.any_value(c).alias(c) for c in ("text_key", "start", "passage")]
    )
    whole = keyed.join(different.where("n > 1").select("passage_key"), "passage_key", "left_semi")

    words = F.split(F.col("passage").cast("string"), " ")
    runs = different.withColumn("words", words).select(
        "n", "text_key", "start", "words", F.explode(F.sequence(F.lit(0), F.size("words") - window)).alias("at")
    )
    run = F.unhex(F.md5(F.array_join(F.slice("words", F.col("at") + 1, window), " ")))
    runs = runs.select("n", "text_key", (F.col("start") + F.col("at")).alias("start"), run.alias("run"))
    twice = runs.groupBy("run").agg(F.sum("n").alias("n")).where("n > 1").select("run")
    # Passages that occur once are the only ones left to judge, and so have one place.
    parts = runs.where("n = 1").join(twice, "run", "left_semi")
    return whole.select("text_key", "start", "stop").union(parts.select("text_key", "start", F.col("start") + window))


def repeated_spans(docs: DataFrame, text_col: str = "text", window: int = WINDOW, shard_passages: int = SHARD_PASSAGES) -> DataFrame:
    """(text_key, spans): the repeated spans (start, stop) by word number, ends
    exclusive, for each distinct text that has any. Spans may overlap. text_key is
    the MD5 digest of the text."""
    spark = docs.sparkSession
    text = F.col(text_col).cast("binary")
    texts = docs.where(F.col(text_col).isNotNull()).select(F.unhex(F.md5(text)).alias("text_key"), text.alias("text"))

    def anchors_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, anchors, places = [], [], []
            for first, words, bounds in hashed_texts(batch.column("text"), fold_case=False):
                for i in range(len(bounds) - 1):
                    found, n = anchor_counts(words[bounds[i] : bounds[i + 1]], window)
                    rows.append(np.full(len(found), first + i))
                    anchors.append(found)
                    places.append(n)
            if rows:
                keys = batch.column("text_key").take(pa.array(np.concatenate(rows)))
                columns = [keys, pa.array(np.concatenate(anchors).view(np.int64)), pa.array(np.concatenate(places))]
                yield pa.RecordBatch.from_arrays(columns, names=["text_key", "anchor", "places"])

    stored = new_run_dir(spark, "anchors")
    texts.mapInArrow(anchors_of, "text_key binary, anchor bigint, places bigint").write.parquet(stored)
    anchors = spark.read.parquet(stored).select("text_key", "anchor")
    repeated = spark.read.parquet(stored).groupBy("anchor").agg(F.sum("places").alias("places")).where("places > 1")
    common = F.col("places") > shard_passages
    suspects = anchors.join(repeated, "anchor").groupBy("text_key").agg(
        F.collect_set(F.when(common, F.col("anchor"))).alias("common"), F.collect_set(F.when(~common, F.col("anchor"))).alias("rare")
    )

    # Copies of a text are one row with their number; they are merged before the shuffle.
    distinct = texts.groupBy("text_key").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))

    def passages_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in hashed_texts(batch.column("text"), fold_case=False):
                rows, starts, stops, codes, common, passages = [], [], [], [], [], []
                for i in range(len(bounds) - 1):
                    anchors = run_anchors(hashes[bounds[i] : bounds[i + 1]], window)[1]
                    words = batch.column("text")[first + i].as_py().split()
                    for name in ("common", "rare"):
                        wanted = batch.column(name)[first + i].values.to_numpy().view(np.uint64)
                        begin, end = anchored_passages(anchors, wanted, window)
                        rows.append(np.full(len(begin), first + i))
                        starts.append(begin)
                        stops.append(end + window)
                        codes.append(anchors[begin])
                        common.append(np.full(len(begin), name == "common"))
                        passages += [b" ".join(words[a:b]) for a, b in zip(begin.tolist(), stops[-1].tolist(), strict=True)]
                row = pa.array(np.concatenate(rows))
                columns = [batch.column("text_key").take(row), batch.column("copies").take(row)]
                columns += [pa.array(np.concatenate(places).astype(np.int32)) for places in (starts, stops)]
                columns += [pa.array(np.concatenate(codes).view(np.int64)), pa.array(np.concatenate(common)), pa.array(passages, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["text_key", "copies", "start", "stop", "anchor", "common", "passage"])

    stored = new_run_dir(spark, "passages")
    distinct.join(suspects, "text_key").mapInArrow(
        passages_of, "text_key binary, copies bigint, start int, stop int, anchor bigint, common boolean, passage binary"
    ).write.option("compression", "zstd").parquet(stored)
    found = spark.read.parquet(stored)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = batch.column("shard")
            parts = shards.flatten()
            passages = parts.field("passage").to_pylist()
            copies, firsts = parts.field("copies").to_pylist(), parts.field("start").to_pylist()
            rows, starts, stops = [], [], []
            end = 0
            for size in shards.value_lengths().to_pylist():
                begin, end = end, end + size
                times: dict[bytes, int] = {}
                for i in range(begin, end):
                    times[passages[i]] = times.get(passages[i], 0) + copies[i]
                repeats = repeated_parts(times, window)
                for i in range(begin, end):
                    for start, stop in repeats[passages[i]]:
                        rows.append(i)
                        starts.append(firsts[i] + start)
                        stops.append(firsts[i] + stop)
            columns = [parts.field("text_key").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int32()), pa.array(stops, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["text_key", "start", "stop"])

    shards = found.where("not common").groupBy("anchor").agg(
        F.collect_list(F.struct("text_key", "copies", "start", "passage")).alias("shard")
    )
    matched = shards.select("shard").mapInArrow(match, "text_key binary, start int, stop int")
    return matched.union(_counted_spans(found.where("common"), window)).groupBy("text_key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def drop_repeats(docs: DataFrame, text_col: str = "text", window: int = WINDOW, shard_passages: int = SHARD_PASSAGES) -> DataFrame:
    """Every row without its repeated passages: ``row`` holds the other input
    columns, ``text`` the remaining words joined by spaces, n_words and
    n_removed count words before and removed.

    All copies of a passage go, the first one too. Null texts have no words.
    Rows that repeat count as copies of each other."""
    rest = F.struct(*[F.col(c) for c in docs.columns if c != text_col] or [F.lit(None).cast("string").alias("none")])
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(rest.alias("row"), text.alias("text"), F.unhex(F.md5(text)).alias("text_key"))
    joined = rows.join(repeated_spans(docs, text_col, window, shard_passages), "text_key", "left").select("row", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                words = text.as_py().split()
                n_words.append(len(words))
                if spans.is_valid:
                    edges = np.zeros(len(words) + 1, np.int32)
                    np.add.at(edges, spans.values.field("start").to_numpy(), 1)
                    np.add.at(edges, spans.values.field("stop").to_numpy(), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                kept.append(b" ".join(words))
                n_removed.append(n_words[-1] - len(words))
            columns = [batch.column("row"), pa.array(kept, pa.binary()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "text", "n_words", "n_removed"])

    schema = f"row {joined.schema['row'].dataType.simpleString()}, text binary, n_words bigint, n_removed bigint"
    return joined.mapInArrow(cut, schema).withColumn("text", F.col("text").cast("string"))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeats(docs).select("row.doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
