"""Rearranges texts so that a model learns to fill in their middle.

A text is cut at two random units, a unit being a run of letters or any other
single character. The middle then moves to the end, behind markers: either
``<P>prefix<S>suffix<M>middle`` (psm) or ``<S>suffix<P>prefix<M>middle`` (spm).
Some texts stay as they are (plain). All draws come from a hash of the
document's id, so a rerun gives the same result.

The cuts are found with an indexable skip list: the text itself is the bottom
lane, and each express lane above it stores how many units and how many code
points a step skips.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from txscreen.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SPM_PERCENT = 20
SEED = "1"

_UNIT = re.compile("[A-Za-z]+|[^A-Za-z]")
# Units under one step of the lowest express lane, and steps under one step of a higher lane.
SPAN, FAN = 32, 16
_CHUNK = 1 << 20


def _span_starts(text: str) -> tuple[int, np.ndarray]:
    """The number of units, and the code point at which every SPAN-th unit starts."""
    units, found, in_word = 0, [], False
    for begin in range(0, len(text), _CHUNK):
        codes = np.frombuffer(text[begin : begin + _CHUNK].encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = (codes | 32) - np.uint32(97) < 26
        inside = letter.copy()
        inside[1:] &= letter[:-1]
        inside[0] &= in_word
        starts = np.flatnonzero(~inside)
        found.append(starts[-units % SPAN :: SPAN] + begin)
        units += len(starts)
        in_word = bool(letter[-1])
    return units, np.concatenate(found) if found else np.empty(0, np.int64)


class UnitIndex:
    """Finds the code point at which a given unit of a text starts."""

    def __init__(self, text: str):
        self.text = text
        self.units, starts = _span_starts(text)
        chars = np.diff(starts, append=len(text))
        units = np.full(len(starts), SPAN)
        units[-1:] = self.units - SPAN * (len(starts) - 1)
        self.lanes = [(units, chars)]
        while len(units) > FAN:
            steps = np.arange(0, len(units), FAN)
            units, chars = np.add.reduceat(units, steps), np.add.reduceat(chars, steps)
            self.lanes.append((units, chars))

    def position(self, rank: int) -> int:
        """Code points before unit ``rank``; the text's length for rank ``units``."""
        node, at, left = 0, 0, rank
        for units, chars in reversed(self.lanes):
            node *= FAN
            while node < len(units) and units[node] <= left:
                left -= int(units[node])
                at += int(chars[node])
                node += 1
        for _ in range(left):
            at = _UNIT.match(self.text, at).end()
        return at


_CUT = StructType([StructField(name, LongType()) for name in ("units", "prefix_chars", "middle_chars")])


@F.pandas_udf(_CUT)
def _cuts(text: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
    rows = []
    for value, a, b in zip(text, first, second):
        index = UnitIndex(value)
        low, high = sorted((int(a) % (index.units + 1), int(b) % (index.units + 1)))
        prefix = index.position(low)
        rows.append((index.units, prefix, index.position(high) - prefix))
    return pd.DataFrame(rows, columns=_CUT.names, dtype="int64")


def _draw(seed: str, key: Column, n: int) -> Column:
    """The n-th random number below 2**32 of a row."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * n + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: str = SEED) -> DataFrame:
    """Every document with its rearranged text.

    ``row`` holds the input row, ``units`` counts the text's units, ``form`` is
    plain, psm or spm, ``prefix_chars`` and ``middle_chars`` are code points (null
    if plain) and ``output`` is the new text. Null texts count as empty. Empty texts
    and texts that contain a marker stay plain. Rows with the same id and text get
    the same result, and so do all rows without an id that share a text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    draws = [_draw(seed, F.col(id_col), n) for n in range(4)]
    form = (
        F.when((text == "") | marked | (draws[2] % 100 >= 100 - PLAIN_PERCENT), "plain")
        .when(draws[3] % 100 < SPM_PERCENT, "spm")
        .otherwise("psm")
    )
    cut = docs.select(
        F.struct("*").alias("row"), text.alias("text"), form.alias("form"), _cuts(text, draws[0], draws[1]).alias("cut")
    )
    before, inside = F.col("cut.prefix_chars"), F.col("cut.middle_chars")
    prefix = F.col("text").substr(F.lit(1), before)
    middle = F.col("text").substr(before + 1, inside)
    suffix = F.col("text").substr(before + inside + 1, F.length("text"))
    output = (
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("text"))
    )
    moved = F.col("form") != "plain"
    return cut.select(
        "row", "cut.units", "form",
        F.when(moved, before).alias("prefix_chars"), F.when(moved, inside).alias("middle_chars"), output.alias("output"),
    )


def restored_text(output: Column, form: Column) -> Column:
    """The original text of an output. A rearranged text holds each marker once,
    so the markers alone tell the parts."""

    def joined(parts: Column) -> Column:
        prefix, suffix = F.when(form == "psm", parts[1]).otherwise(parts[2]), F.when(form == "psm", parts[2]).otherwise(parts[1])
        return F.concat(prefix, parts[3], suffix)

    # The one-item array binds the parts, so the output is split once.
    parts = F.array(F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}"))
    return F.when(form == "plain", output).otherwise(F.transform(parts, joined)[0])


def fill_in_middle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document was cut, with digests of the output and of the text
    rebuilt from it."""
    done = fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return done.select(
        "row.doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
