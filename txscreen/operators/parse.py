"""Validation and parsing of topic messages and export file lines.

Both inputs become the same transaction layout, located by ``origin`` (topic
or file name), ``part_no`` (topic partition, 0 for files) and ``position``
(offset or line number). A record that is not well formed is never dropped
silently: it goes to the quarantine with the first rule it breaks, so parsed
rows plus quarantined rows are exactly the input records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import (
    ERR_BAD_TIMESTAMP,
    ERR_FIELD_COUNT,
    ERR_MISSING_PARTY,
    ERRORS,
    LINE_FIELDS,
    MESSAGE_FIELDS,
)
from ..functions.fields import (
    decode_utf8,
    field,
    split_fields,
    strict_tx_dt,
    strip_line_ends,
    strip_one_cr,
)
from ..functions.ids import FILE_KIND, TOPIC_KIND, location_id

LOCATOR = ["origin", "part_no", "position"]
TX_COLUMNS = [
    "origin",
    "part_no",
    "position",
    "tx_id",
    "tx_dt",
    "from_party_id",
    "from_party_name",
    "to_party_id",
    "to_party_name",
]
QUARANTINE_COLUMNS = ["origin", "part_no", "position", "raw", "error"]

MESSAGES_SOURCE = "payment_messages"
FILES_SOURCE = "payment_files"


def prepare_messages(messages: DataFrame, dedupe: bool = False) -> DataFrame:
    """Topic records as text: decoded as UTF-8, all trailing CR/LF removed.

    A topic holds one record per (topic, partition, offset), so the
    locator is a key and no shuffle is spent on it. For record dumps that
    may hold redelivered copies of a record, ``dedupe`` keeps one of them.
    """
    out = messages.select(
        F.col("topic").alias("origin"),
        F.col("part_no").cast("int").alias("part_no"),
        F.col("msg_offset").cast("bigint").alias("position"),
        F.col("publish_ts"),
        strip_line_ends(decode_utf8(F.col("value"))).alias("text"),
    )
    return out.dropDuplicates(LOCATOR) if dedupe else out


def prepare_lines(files: DataFrame, dedupe: bool = False) -> DataFrame:
    """Export file lines with one trailing CR removed; part_no is 0.

    (file, line number) is a key of a line table; ``dedupe`` removes
    copies from tables that may hold them.
    """
    out = files.select(
        F.col("file_name").alias("origin"),
        F.lit(0).cast("int").alias("part_no"),
        F.col("line_no").cast("bigint").alias("position"),
        strip_one_cr(F.coalesce(F.col("line"), F.lit(""))).alias("text"),
    )
    return out.dropDuplicates(LOCATOR) if dedupe else out


def _classify(prepared: DataFrame, n_fields: int, first: int) -> DataFrame:
    """Adds the typed fields and ``error`` (NULL when the record is valid).

    ``first`` is the 0-based index of tx_dt; the four party fields follow it.
    The fields are split once and the time parsed once per record, in a
    projection below a one-row generator that yields the parsed fields.
    """
    split = prepared.select("*", split_fields(F.col("text")).alias("_f"))
    f = F.col("_f")
    typed = split.select(
        *prepared.columns,
        F.size(f).alias("_n"),
        strict_tx_dt(field(f, first)).alias("tx_dt"),
        field(f, first + 1).alias("from_party_id"),
        field(f, first + 2).alias("from_party_name"),
        field(f, first + 3).alias("to_party_id"),
        field(f, first + 4).alias("to_party_name"),
    )
    error = (
        F.when(F.col("_n") != n_fields, F.lit(ERR_FIELD_COUNT))
        .when(F.col("tx_dt").isNull(), F.lit(ERR_BAD_TIMESTAMP))
        .when((F.col("from_party_id") == "") | (F.col("to_party_id") == ""), F.lit(ERR_MISSING_PARTY))
    )
    # The parsed fields come out of the generator, so filters on them (and
    # the null checks Spark infers for join keys) stay above it and never
    # re-evaluate the parse; the record's own columns ride along as the
    # generator's child output, so unused ones are pruned down to the scan.
    parsed = F.struct(
        "tx_dt", "from_party_id", "from_party_name", "to_party_id", "to_party_name", error.alias("error")
    )
    return typed.select(*prepared.columns, F.inline(F.array(parsed)))


def classify_messages(prepared: DataFrame) -> DataFrame:
    # source;sent_dt;tx_dt;from_id;from_name;to_id;to_name
    return _classify(prepared, MESSAGE_FIELDS, 2)


def classify_lines(prepared: DataFrame) -> DataFrame:
    # tx_dt;from_id;from_name;to_id;to_name
    return _classify(prepared, LINE_FIELDS, 0)


def _tx_id(kind: str):
    return location_id(kind, F.col("origin"), F.col("part_no"), F.col("position")).alias("tx_id")


def message_rows(classified: DataFrame, *extra: str) -> DataFrame:
    """Valid classified messages in the transaction layout."""
    return classified.where(F.col("error").isNull()).select(
        *LOCATOR, _tx_id(TOPIC_KIND), *TX_COLUMNS[4:], *extra
    )


def line_rows(classified: DataFrame) -> DataFrame:
    """Valid classified export lines in the transaction layout."""
    return classified.where(F.col("error").isNull()).select(*LOCATOR, _tx_id(FILE_KIND), *TX_COLUMNS[4:])


def parse_messages(messages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid topic records as transactions; source and sent_dt are dropped.

    ``extra`` keeps more prepared columns, such as publish_ts.
    """
    return message_rows(classify_messages(prepare_messages(messages)), *extra)


def parse_file_lines(files: DataFrame) -> DataFrame:
    """Valid export lines as transactions; header, trailer and blank lines are invalid."""
    return line_rows(classify_lines(prepare_lines(files)))


def transactions(messages: DataFrame, files: DataFrame) -> DataFrame:
    """All valid payments from both sources, repeats kept."""
    return parse_messages(messages).unionByName(parse_file_lines(files))


def quarantine(messages: DataFrame, files: DataFrame) -> DataFrame:
    """Every invalid record with its prepared text and first failing rule."""
    m = classify_messages(prepare_messages(messages))
    f = classify_lines(prepare_lines(files))
    pick = [*LOCATOR, F.col("text").alias("raw"), "error"]
    return (
        m.where(F.col("error").isNotNull()).select(*pick)
        .unionByName(f.where(F.col("error").isNotNull()).select(*pick))
    )


def assign_tx_id(messages: DataFrame, files: DataFrame) -> DataFrame:
    """The stable id of every record of both sources, valid or not."""
    m = prepare_messages(messages).select(*LOCATOR, _tx_id(TOPIC_KIND))
    f = prepare_lines(files).select(*LOCATOR, _tx_id(FILE_KIND))
    return m.unionByName(f)


def _error_tally(classified: DataFrame, source: str) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("total")] + [
        F.count_if(F.col("error") == e).alias(e) for e in ERRORS
    ]
    wide = classified.agg(*aggs)
    stacked = ", ".join(f"'{e}', `{e}`" for e in ERRORS)
    return wide.select(
        F.lit(source).alias("source_table"),
        "total",
        F.expr(f"stack({len(ERRORS)}, {stacked}) as (error, records)"),
    )


def error_summary(messages: DataFrame, files: DataFrame) -> DataFrame:
    """Quarantined records per source table and error kind, with their share
    of all records of that table; every combination is present."""
    m = _error_tally(classify_messages(prepare_messages(messages)), MESSAGES_SOURCE)
    f = _error_tally(classify_lines(prepare_lines(files)), FILES_SOURCE)
    return m.unionByName(f).select(
        "source_table",
        "error",
        F.col("records").cast("bigint").alias("records"),
        F.when(F.col("total") > 0, F.col("records") / F.col("total"))
        .otherwise(F.lit(0.0))
        .alias("share"),
    )
