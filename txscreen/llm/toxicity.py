"""Grades how toxic texts are.

A cumulative-link model predicts ordered severity grades. Words and word
beginnings have weights, so that an insult counts whatever its ending. Their sum
is a text's score, and ordered thresholds cut the score into grades:

    P(grade > k) = sigmoid(score - threshold[k])

The expected severity is the sum of these probabilities over k.

The model is fitted on a bounded sample of labelled documents and then reads
every document in full.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscreen.llm.words import plain_words
from txscreen.sources.tables import read_table

# Labelled documents the model is fitted on, those with the lowest id hashes.
FIT_ROWS = 8_000
# Word parts that enter the model, and in how many fitted documents each must occur.
VOCABULARY = 300
LEAST_DOCUMENTS = 5
# Bytes of the word beginnings that can enter the model.
BEGINNINGS = range(4, 13)
# Standard errors by which a part's share must differ between grades. With many
# thousands of parts to choose from, smaller differences arise by chance.
LEAST_STRENGTH = 6.0


def word_parts(word: bytes) -> list[bytes]:
    """The word, marked by a space as whole, and its beginnings."""
    return [word + b" ", *(word[:n] for n in BEGINNINGS if n <= len(word))]


def count_parts(words: Counter, wanted: Container[bytes]) -> Counter:
    """How often the wanted parts occur in the counted words."""
    found = Counter()
    for word, n in words.items():
        for part in word_parts(word):
            if part in wanted:
                found[part] += n
    return found


@dataclass(frozen=True)
class SeverityModel:
    weights: dict[bytes, float]
    thresholds: tuple[float, ...]

    def chances(self, words: list[bytes]) -> list[float]:
        """P(grade > k) for each threshold k."""
        score = sum(self.weights[p] * np.log1p(n) for p, n in count_parts(Counter(words), self.weights).items())
        return [float(1 / (1 + np.exp(np.clip(t - score, -50, 50)))) for t in self.thresholds]


def _telling_parts(rows: list[tuple[int, Counter]], size: int) -> list[bytes]:
    """The word parts whose share of documents differs most between grade 0 and
    the grades above, in standard errors. Of beginnings of each other that occur
    in equally many documents, only the shortest is taken."""
    toxic = sum(grade > 0 for grade, _ in rows)
    clean = len(rows) - toxic
    inside, outside = Counter(), Counter()
    for grade, words in rows:
        (inside if grade else outside).update({part for word in words for part in word_parts(word)})
    strength = {}
    for part in inside.keys() | outside.keys():
        a, b = inside[part], outside[part]
        shorter = part[:-1]
        if a + b >= LEAST_DOCUMENTS and (a, b) != (inside.get(shorter), outside.get(shorter, 0)):
            share = (a + b) / len(rows)
            error = (share * (1 - share) * (1 / max(toxic, 1) + 1 / max(clean, 1))) ** 0.5
            strength[part] = abs(a / max(toxic, 1) - b / max(clean, 1)) / max(error, 1e-9)
    telling = [p for p in strength if strength[p] >= LEAST_STRENGTH]
    return sorted(telling, key=lambda p: (-strength[p], p))[:size]


def fit(rows: list[tuple[int, Counter]], vocabulary: int = VOCABULARY, rounds: int = 600, decay: float = 1e-4) -> SeverityModel:
    """Fits the model to (grade, word counts) rows by gradient descent.

    Thresholds are a first value plus positive steps, so they stay in order.
    Without rows, or with one grade only, every text gets the lowest severity."""
    grades = np.array([g for g, _ in rows], dtype=int)
    if len(set(grades.tolist())) < 2:
        return SeverityModel({}, (50.0,))
    parts = _telling_parts(rows, vocabulary)
    place = {p: i for i, p in enumerate(parts)}
    x = np.zeros((len(rows), len(parts)), dtype=np.float32)
    for i, (_, counts) in enumerate(rows):
        for part, n in count_parts(counts, place).items():
            x[i, place[part]] = np.log1p(n)
    top = int(grades.max())
    above = (grades[:, None] > np.arange(top)[None, :]).astype(float)
    params = np.concatenate([np.zeros(len(parts)), [1.0], np.zeros(top - 1)])
    mean, spread = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, rounds + 1):
        w, first, gaps = params[: len(parts)], params[len(parts)], np.exp(params[len(parts) + 1 :])
        thresholds = first + np.concatenate([[0.0], np.cumsum(gaps)])
        miss = 1 / (1 + np.exp(np.clip(thresholds[None, :] - (x @ w)[:, None], -50, 50))) - above
        down = -miss.mean(axis=0)
        slope = np.concatenate([
            x.T @ miss.sum(axis=1) / len(rows) + decay * w,
            [down.sum()],
            [down[k + 1 :].sum() * gaps[k] for k in range(top - 1)],
        ])
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        params = params - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    gaps = np.exp(params[len(parts) + 1 :])
    thresholds = params[len(parts)] + np.concatenate([[0.0], np.cumsum(gaps)])
    return SeverityModel(dict(zip(parts, map(float, params), strict=False)), tuple(map(float, thresholds)))


def grade_documents(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """Every row with its expected severity: ``row`` holds the other input
    columns, severity lies between 0 and the highest grade, and grade is the
    highest one reached with a chance of one half or more. Null and empty
    texts are graded as texts without any telling word."""
    rest = F.struct(*[F.col(c) for c in docs.columns if c != text_col] or [F.lit(None).cast("string").alias("none")])
    rows = docs.select(rest.alias("row"), F.col(text_col).cast("binary").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = [shared.value.chances(plain_words(t.as_py() or b"")) for t in batch.column("text")]
            severity = pa.array([sum(c) for c in chances], pa.float64())
            grades = pa.array([sum(p >= 0.5 for p in c) for c in chances], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("row"), severity, grades], names=["row", "severity", "grade"])

    return rows.mapInArrow(grade, f"row {rows.schema['row'].dataType.simpleString()}, severity double, grade int")


def labelled_rows(docs: DataFrame, labels: DataFrame, limit: int = FIT_ROWS) -> list[tuple[int, Counter]]:
    """(toxic, word counts) of at most ``limit`` labelled documents."""
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    )
    # At most ``limit`` ids, so they can be sent to every task.
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [Counter(plain_words(t.as_py() or b"")) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array([list(c) for c in counts], pa.list_(pa.binary())), pa.array([list(c.values()) for c in counts], pa.list_(pa.int32()))],
                names=["toxic", "words", "counts"],
            )

    counted = texts.select("toxic", "text").mapInArrow(count, "toxic int, words array<binary>, counts array<int>")
    return [(r.toxic, Counter(dict(zip(map(bytes, r.words), r.counts, strict=True)))) for r in counted.toLocalIterator()]


def severity_grades(rows: list[tuple[int, Counter]], telling: int = VOCABULARY) -> list[tuple[int, Counter]]:
    """Turns yes/no labels into grades 0, 1 and 2: toxic documents with more
    than the usual number of telling words are severe."""
    parts = set(_telling_parts(rows, telling))
    amount = [sum(n for w, n in counts.items() if not parts.isdisjoint(word_parts(w))) for _, counts in rows]
    toxic = sorted(a for a, (label, _) in zip(amount, rows, strict=True) if label)
    middle = toxic[len(toxic) // 2] if toxic else 0
    return [((1 + (a > middle)) if label else 0, counts) for a, (label, counts) in zip(amount, rows, strict=True)]


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity (0 to 2), grade and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit(severity_grades(labelled_rows(docs, read_table(spark, data_dir, "labels"))))
    return grade_documents(docs, model).select("row.doc_id", "severity", "grade", (F.col("grade") > 0).alias("toxic"))
