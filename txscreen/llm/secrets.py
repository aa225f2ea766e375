"""Finds credentials in texts.

Fixed patterns find assigned passwords and tokens, access keys and long hex
strings. These finds are labelled examples: from a bounded sample of them, one
automaton for each kind learns how such credentials are written, and another
learns ordinary long words. Every other long string is then scored by how much
likelier its format is under a credential automaton than under that of words,
which also finds credentials without a tell-tale name in front of them. Texts are
read once to learn and once to score, so that no table of credentials is stored.

Those credentials are among the other long strings too, and may outnumber the
words. So words are learned from strings that several texts use in different
places, and then from the first few of each text that look like words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txscreen.llm.automaton import Automaton
from txscreen.sources.tables import read_table

ASSIGN, ACCESS, HEX, FORMAT = KINDS = ("assign", "access", "hex", "format")
WORD = "word"

# Distinct examples of each kind that the automata learn from.
EXAMPLES = 500
# Characters of an example. A few hundred show a format; the likelihood later covers whole strings.
EXAMPLE_CHARS = 200
# Characters before a string that tell its places apart. Copies of a passage are one place.
PLACE_CHARS = 20
# Strings of one text that count as words by their look alone.
LOOKS_PER_TEXT = 10
# How much likelier per character, in nats, a string must be as a credential.
MARGIN = 0.5

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

# Keys drawn at random hardly ever hold lower-case letters only.
_LOOKS = re.compile(r"[A-Za-z][a-z]+")

_WORD = "struct<value:string, place:string, looks:boolean>"
_SPAN = "struct<kind:string, start:int, stop:int, value:string>"
_SCORED = "struct<kind:string, start:int, stop:int, score:double>"


def known_secrets(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, stop, credential) of every fixed-pattern find, by start."""
    found = []
    if ":" in text or "=" in text:
        found += [(ASSIGN, m.start(), m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(ACCESS, m.start(), m.end(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(HEX, m.start(), m.end(), m[0]) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def long_strings(text: str, known: list[tuple[str, int, int, str]]) -> list[tuple[str, int, int, str]]:
    """Long strings that touch none of the known spans. Plain numbers are no credentials."""
    found = []
    at = 0
    spans = sorted((start, stop) for _, start, stop, _ in known)
    for m in _LONG.finditer(text):
        while at < len(spans) and spans[at][1] <= m.start():
            at += 1
        if not m[0].isdigit() and (at == len(spans) or spans[at][0] >= m.end()):
            found.append((WORD, m.start(), m.end(), m[0]))
    return found


def possible_words(text: str, others: list[tuple[str, int, int, str]]) -> list[tuple[str, str, bool]]:
    """(string, place, looks like a word) of each distinct long string, where it first stands."""
    found, looks = {}, 0
    for _, start, _, value in others:
        value = value[:EXAMPLE_CHARS]
        if value not in found:
            like = looks < LOOKS_PER_TEXT and _LOOKS.fullmatch(value) is not None
            looks += like
            found[value] = (value, text[max(0, start - PLACE_CHARS) : start], like)
    return list(found.values())


def _extract(docs: DataFrame, text_col: str) -> DataFrame:
    """Each row with its known secrets, its other long strings and the possible words among those."""
    names = ("kind", "start", "stop", "value")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, others, words = [], [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                spans = known_secrets(text)
                known.append([dict(zip(names, s, strict=True)) for s in spans])
                rest = long_strings(text, spans)
                others.append([dict(zip(names, s, strict=True)) for s in rest])
                words.append([dict(zip(("value", "place", "looks"), w, strict=True)) for w in possible_words(text, rest)])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("value", pa.string())]))
            word = pa.list_(pa.struct([("value", pa.string()), ("place", pa.string()), ("looks", pa.bool_())]))
            columns = [batch.column("row"), pa.array(known, kind), pa.array(others, kind), pa.array(words, word)]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "known", "others", "words"])

    rest = F.struct(*[F.col(c) for c in docs.columns if c != text_col] or [F.lit(None).cast("string").alias("none")])
    rows = docs.select(rest.alias("row"), F.col(text_col).alias("text"))
    row_type = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(extract, f"row {row_type}, known array<{_SPAN}>, others array<{_SPAN}>, words array<{_WORD}>")


def learn_formats(found: DataFrame, examples: int = EXAMPLES) -> dict[str, Automaton]:
    """One automaton for each kind, from its ``examples`` distinct strings with
    the lowest hashes. Words that stand in several places come first."""
    known = F.transform("known", lambda s: F.struct(s["kind"].alias("kind"), s["value"].alias("value"), F.lit("").alias("place"), F.lit(True).alias("looks")))
    words = F.transform("words", lambda w: F.struct(F.lit(WORD).alias("kind"), w["value"].alias("value"), w["place"].alias("place"), w["looks"].alias("looks")))
    strings = found.select(F.inline(F.concat(known, words))).groupBy("kind", "value").agg(
        (F.min("place") < F.max("place")).alias("several"), F.max("looks").alias("looks")
    )
    # The rank is limited before the shuffle, so each task passes on no more than ``examples`` strings of a kind.
    order = Window.partitionBy("kind").orderBy(F.desc("several"), F.xxhash64("value"), "value")
    chosen = strings.where("several or looks").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= examples)
    values: dict[str, list[str]] = {}
    for r in sorted(chosen.select("kind", "rank", "value").collect()):
        values.setdefault(r.kind, []).append(r.value[:EXAMPLE_CHARS])
    return {kind: Automaton(strings) for kind, strings in values.items()}


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every row with its secrets: ``row`` holds the other input columns and
    ``secrets`` the spans (kind, start, stop, score) by start, then kind.

    Offsets count code points, ends exclusive. The score is the log-likelihood
    per character as a credential less that as a word; fixed-pattern finds stay
    whatever their score. Null and empty texts have no secrets."""
    found = _extract(docs, text_col)
    automata = learn_formats(found)
    shared = docs.sparkSession.sparkContext.broadcast(automata)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word = shared.value.get(WORD)
        formats = [a for kind, a in shared.value.items() if kind != WORD]

        def lead(value: str) -> float:
            best = max((a.likelihood(value) for a in formats), default=float("-inf"))
            return best - word.likelihood(value) if word else best

        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            rows = []
            for known, others in zip(batch.column("known").to_pylist(), batch.column("others").to_pylist(), strict=True):
                spans = [s | {"score": lead(s["value"])} for s in known]
                if formats and word:
                    spans += [s | {"kind": FORMAT, "score": x} for s in others if (x := lead(s["value"])) > MARGIN]
                spans.sort(key=lambda s: (s["start"], KINDS.index(s["kind"])))
                rows.append([{k: s[k] for k in ("kind", "start", "stop", "score")} for s in spans])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(rows, kind)], names=["row", "secrets"])

    return found.mapInArrow(score, f"row {found.schema['row'].dataType.simpleString()}, secrets array<{_SCORED}>")


def written_spans(spans: Column) -> Column:
    """The spans as text: kind:start:stop, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the
    fixed-pattern spans, and all spans including those found by format."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    secrets = F.col("secrets")
    return find_secrets(docs).select(
        "row.doc_id",
        count_kind(secrets, ASSIGN).alias("n_assign"),
        count_kind(secrets, ACCESS).alias("n_access"),
        count_kind(secrets, HEX).alias("n_hex"),
        F.sha2(written_spans(F.filter(secrets, lambda s: s["kind"] != FORMAT)), 256).alias("base_sha256"),
        written_spans(secrets).alias("spans"),
        count_kind(secrets, FORMAT).alias("n_format"),
    )
