"""Finds personal data in texts and masks it.

Patterns propose spans, checks confirm them (number ranges, the Luhn sum of
card numbers, the mod-97 remainder of IBANs), and nearby words raise or lower
the confidence. Masking replaces each span by its kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscreen.llm.secrets import count_kind, written_spans
from txscreen.sources.tables import read_table

EMAIL, IP, CARD, PHONE, IBAN = KINDS = ("email", "ip", "card", "phone", "iban")

# Confidence before the context is read.
PRIOR = {EMAIL: 0.9, IP: 0.6, CARD: 0.7, PHONE: 0.6, IBAN: 0.8}
# Whole words within CONTEXT characters before a span that speak for or against its kind, also in the plural.
CONTEXT = 40
FOR = {
    EMAIL: ("mail", "email", "contact", "write to"),
    IP: ("ip", "address", "host", "server", "login"),
    CARD: ("card", "visa", "mastercard", "payment", "credit"),
    PHONE: ("phone", "telephone", "call", "tel", "mobile", "fax"),
    IBAN: ("iban", "account", "bank", "transfer"),
}
AGAINST = {IP: ("version", "release"), CARD: ("isbn", "order", "serial"), PHONE: ("isbn", "order", "serial"), IBAN: ("serial", "part no")}
_SPEAKS = [
    {kind: re.compile(rf"(?<![^\W_])(?:{'|'.join(words)})s?(?![^\W_])") for kind, words in side.items()} for side in (FOR, AGAINST)
]
STEP = 0.25
# IBANs need this confidence; the other kinds are reported at any.
LEAST_SCORE = 0.6

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A run of digits fails as a whole, so only its first digit is tried.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Characters of an IBAN by its country code, with those of countries that use IBANs without being registered.
_IBAN_LENGTHS = {
    code: length
    for length, codes in {
        15: "NO",
        16: "BE",
        18: "DK FI FK FO GL NL SD",
        19: "MK SI",
        20: "AT BA EE KZ LT LU MN XK",
        21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA",
        23: "AE GI IL IQ OM SO TL",
        24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "AO CV GW LY MZ PT ST",
        26: "DZ IR IS TR",
        27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
        28: "AL AZ BF BJ BY CI CY DO EG GT HN HU LB MA ML NE NI PL SN SV TG",
        29: "BR PS QA UA",
        30: "JO KW MU YE",
        31: "MT SC",
        32: "LC",
        33: "RU",
    }.items()
    for code in codes.split()
}
_IBAN_START = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}")
_IBAN_REST = {n: re.compile(rf"(?: ?[A-Z0-9]){{{n - 4}}}(?![A-Za-z0-9])") for n in set(_IBAN_LENGTHS.values())}
_NOT_DIGITS = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Doubles every second digit from the right; the digit sum must end in 0."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod97(iban: str) -> bool:
    """The IBAN with its first four characters moved to the end, letters as 10 to 35, leaves 1."""
    plain = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Starts from each @, so that long runs without one cost nothing."""
    end = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            yield start, m.end()
            end = m.end()


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Takes as many characters as the country's IBANs have, whatever follows after a space."""
    end = 0
    for m in _IBAN_START.finditer(text):
        length = _IBAN_LENGTHS.get(m[1])
        rest = length and m.start() >= end and _IBAN_REST[length].match(text, m.end())
        if rest and mod97(text[m.start() : rest.end()]):
            end = rest.end()
            yield m.start(), end


def _in_byte(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) <= 3 and int(number or 0) <= 255


def _digits(m: re.Match) -> str:
    return _NOT_DIGITS.sub("", m[0])


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, stop, score) of all personal data, by kind, then start."""
    found = [(EMAIL, *span) for span in _emails(text)] if "@" in text else []
    found += [(IP, *m.span()) for m in _IP.finditer(text) if all(map(_in_byte, m.groups()))]
    found += [(CARD, *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() > 12 and 13 <= len(d := _digits(m)) <= 19 and luhn(d)]
    if "+" in text:
        found += [(PHONE, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m)) <= 15]
    scored = [(kind, start, stop, _score(text, kind, start)) for kind, start, stop in found]
    for start, stop in _ibans(text):
        if (score := _score(text, IBAN, start)) >= LEAST_SCORE:
            scored.append((IBAN, start, stop, score))
    return scored


def _score(text: str, kind: str, start: int) -> float:
    first = max(0, start - CONTEXT)
    # A word that the context cuts in two does not count.
    while 0 < first < start and text[first - 1].isalnum() and text[first].isalnum():
        first += 1
    before = text[first:start].lower()
    for_it, against = (kind in side and side[kind].search(before) is not None for side in _SPEAKS)
    return round(min(1.0, PRIOR[kind] + STEP * for_it - STEP * against), 2)


def mask(text: str, spans: list[tuple[str, int, int, float]]) -> str:
    """The text with each span replaced by its kind in brackets. Spans that
    overlap become one, named after the first."""
    parts, end = [], 0
    for kind, start, stop, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= end:
            parts += [text[end:start], f"[{kind}]"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def find_pii(docs: DataFrame, text_col: str = "text", masked: bool = False) -> DataFrame:
    """Every row with its personal data: ``row`` holds the other input columns,
    ``pii`` the spans (code points, ends exclusive) and, if asked for, ``text``
    the masked text. Null and empty texts have no spans and stay as they are."""
    rest = F.struct(*[F.col(c) for c in docs.columns if c != text_col] or [F.lit(None).cast("string").alias("none")])
    rows = docs.select(rest.alias("row"), F.col(text_col).alias("text"))
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("score", pa.float64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, texts = [], []
            for value in batch.column("text"):
                text = value.as_py()
                own = find_spans(text) if text else []
                spans.append([dict(zip(("kind", "start", "stop", "score"), s, strict=True)) for s in own])
                if masked:
                    texts.append(mask(text, own) if own else text)
            columns, names = [batch.column("row"), pa.array(spans, span)], ["row", "pii"]
            if masked:
                columns, names = [*columns, pa.array(texts, pa.string())], [*names, "text"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = f"row {rows.schema['row'].dataType.simpleString()}, pii array<struct<kind:string, start:int, stop:int, score:double>>"
    return rows.mapInArrow(find, schema + ", text string" * masked)


def mask_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with personal data masked and all other columns as they were."""
    found = find_pii(docs, text_col, masked=True)
    return found.select(*[F.col("text" if c == text_col else f"row.`{c}`").alias(c) for c in docs.columns])


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the
    pattern spans without IBANs, all spans, and the score of each."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pii = F.col("pii")
    return find_pii(docs).select(
        "row.doc_id",
        *[count_kind(pii, kind).alias(f"n_{kind}") for kind in (EMAIL, IP, CARD, PHONE)],
        F.sha2(written_spans(F.filter(pii, lambda s: s["kind"] != IBAN)), 256).alias("base_sha256"),
        written_spans(pii).alias("spans"),
        count_kind(pii, IBAN).alias("n_iban"),
        F.col("pii.score").alias("scores"),
    )
