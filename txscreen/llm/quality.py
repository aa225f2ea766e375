"""Quality rules as a short-circuit cascade.

Every rule rejects documents by one property of the text. Before a run, each
rule is tried alone on a small sample, which gives its cost (seconds) and its
selectivity (share of documents rejected). The cascade then asks the rules in
the order of rejections per second, and a document leaves at its first failing
rule, so the expensive rules see only what the cheap ones let through. The
order changes the speed, never the verdict.

Everything is a column expression, evaluated row by row without a shuffle.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txscreen.session import new_run_dir
from txscreen.sources.tables import read_table

WINDOW = 8
SAMPLE_ROWS = 500

_SPACES = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Rule:
    """Rejects a text for which ``fails`` is true. ``fails`` gets the columns
    text and words."""

    name: str
    fails: Callable[[Column, Column], Column]


def split_words(text: Column) -> Column:
    """Words between spaces, tabs and line ends; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), _SPACES), lambda w: w != "")


def word_characters(words: Column) -> Column:
    return F.length(F.array_join(words, "")).cast("long")


def symbols(text: Column) -> Column:
    """Characters that are common in markup and code and rare in prose."""
    return F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0)).cast("long")


def _written_lines(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = _written_lines(text)
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def window_codes(words: Column) -> Column:
    """Hash of each run of eight words, in order.

    Runs double in length: two neighbouring words, then two such pairs, then
    two such fours. Each step is one hash per word."""

    def doubled(size: int) -> Callable[[Column], Column]:
        def join_neighbours(codes: Column) -> Column:
            rest = F.greatest(F.size(codes) - size, F.lit(0))
            return F.zip_with(F.slice(codes, 1, rest), F.slice(codes, size + 1, rest), lambda a, b: F.xxhash64(a, b))

        return join_neighbours

    codes = F.array(F.transform(words, lambda w: F.xxhash64(w)))
    for size in (1, 2, 4):
        # The one-item array binds the previous step, so it is computed once.
        codes = F.transform(codes, doubled(size))
    return codes[0]


def repeated_words(codes: Column) -> Column:
    """Words inside runs of eight words that the text holds twice or more.

    The repeats are found by sorting (hash, place) pairs, so long texts cost
    n log n; texts without any repeat stop after one distinct count."""

    def places(pairs: Column) -> Column:
        def repeats(pair: Column, i: Column) -> Column:
            before, after = F.get(pairs, i - 1)["code"], F.get(pairs, i + 1)["code"]
            return F.coalesce(pair["code"] == before, F.lit(False)) | F.coalesce(pair["code"] == after, F.lit(False))

        return F.array_sort(F.transform(F.filter(pairs, repeats), lambda p: p["place"]))

    pairs = F.array_sort(F.transform(codes, lambda c, i: F.struct(c.alias("code"), i.alias("place"))))
    # The one-item array binds the sorted pairs to a name, so they are sorted once.
    repeated = F.transform(F.array(pairs), places)[0]
    covered = F.aggregate(
        repeated,
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words")),
        lambda a, p: F.struct(p.alias("last"), (a["words"] + F.least(F.lit(WINDOW), p - a["last"])).alias("words")),
        lambda a: a["words"],
    )
    return F.when(F.size(F.array_distinct(codes)) < F.size(codes), covered).otherwise(0).cast("long")


# Thresholds leave room for lists, tables and code; they catch text that is
# mostly markup, mostly repetition or hardly any language.
RULES = (
    Rule("few_words", lambda text, words: F.size(words) < 20),
    Rule("repetition", lambda text, words: 100 * repeated_words(window_codes(words)) > 30 * F.size(words)),
    Rule("symbols", lambda text, words: symbols(text) * 4 > F.size(words)),
    Rule("duplicate_lines", lambda text, words: duplicate_lines(text) * 2 > F.size(_written_lines(text))),
    Rule("word_length", lambda text, words: ~word_characters(words).between(2 * F.size(words), 20 * F.size(words))),
)


def _with_words(docs: DataFrame, text_col: str) -> DataFrame:
    return docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"), split_words(F.col(text_col)).alias("words"))


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second, measured one by one on ``sample_rows`` rows.

    The first rows are fetched once, from as few partitions as hold them, and stored,
    so neither the size of the corpus nor the reading of it enters the measured times."""
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "rule-sample")
    texts = [F.lit(r[0]) for r in docs.select(F.col(text_col).cast("string")).head(sample_rows)]
    spark.range(1).select(F.explode(F.array(*texts).cast("array<string>")).alias("text")).write.parquet(path)
    sample = _with_words(spark.read.schema("text string").parquet(path), "text")

    def run(measure: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.sum(measure.cast("int"))).first()[0] or 0
        return time.perf_counter() - began, rejected

    run(F.lit(True))
    idle, _ = run(F.size("words") < 0)
    rates = {}
    for rule in rules:
        cost, rejected = run(rule.fails(F.col("text"), F.col("words")))
        rates[rule.name] = rejected / max(cost - idle, 1e-3)
    return sorted(rules, key=lambda r: -rates[r.name])


def passes(rules: list[Rule], text: Column, words: Column) -> Column:
    """True if no rule rejects the text. Later rules run only if earlier ones pass."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(F.coalesce(rule.fails(text, words), F.lit(False)), False).otherwise(verdict)
    return verdict


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """The documents that pass every rule, with their columns as they were.

    Null and empty texts have no words and are rejected. Repeated rows are
    judged alike and an empty table stays empty."""
    ordered = order_rules(docs, rules, text_col)
    return _with_words(docs, text_col).where(passes(ordered, F.col("text"), F.col("words"))).select("row.*")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether it is worth keeping.

    A null text counts as a text without words: all its counts are 0 and it
    fails. base_failed covers length and repetition alone; kept asks all rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rest = [r for r in order_rules(docs) if r.name not in ("few_words", "repetition")]
    measured = (
        docs.withColumn("words", split_words(F.col("text")))
        .withColumn("codes", window_codes(F.col("words")))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            word_characters(F.col("words")).alias("word_chars"),
            symbols(F.col("text")).alias("n_symbols"),
            duplicate_lines(F.col("text")).alias("n_dup_lines"),
            repeated_words(F.col("codes")).alias("n_repeat_words"),
            passes(rest, F.col("text"), F.col("words")).alias("passed"),
        )
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & F.col("passed")).alias("kept"),
    )
