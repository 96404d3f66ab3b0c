"""Personal data in texts: proposed by patterns, confirmed by checksums, scored by context."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import slices
from tidewater.sources.tables import load

SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"

# The base kinds in the order in which equal starts are listed.
BASE_KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_NOT_DIGIT = re.compile(r"[^0-9]+")

# Score before looking at the context: checksums say more than a pattern alone.
_BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.95}

# Words just before a span that make its kind more or less likely.
_SUPPORT = {
    "email": ("mail", "contact", "write to"),
    "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
    "iban": ("iban", "account", "bank"),
}
_DOUBT = {"ip": ("version", "release", "section"), "card": ("isbn", "serial", "tracking"), "phone": ("version", "equation")}
_CONTEXT_CHARS = 40
_SUPPORT_WEIGHT, _DOUBT_WEIGHT = 0.1, 0.3


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Whether the check digits of an international bank account number are right."""
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from their ``@`` in linear time."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        else:
            free = at + 1
        at = text.find("@", free)


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                yield "phone", *m.span()
    for m in _IBAN.finditer(text):
        compact = m[0].replace(" ", "")
        if 15 <= len(compact) <= 34 and passes_mod97(compact):
            yield "iban", *m.span()


def _score(text: str, kind: str, start: int) -> float:
    before = text[max(0, start - _CONTEXT_CHARS) : start].lower()
    score = _BASE_SCORE[kind]
    score += _SUPPORT_WEIGHT * any(word in before for word in _SUPPORT[kind])
    score -= _DOUBT_WEIGHT * any(word in before for word in _DOUBT.get(kind, ()))
    return min(1.0, round(score, 2))


def personal_spans(text: str | None) -> list[dict]:
    """All confirmed spans of a text by start, then kind; offsets count code points."""
    order = (*BASE_KINDS, "iban")
    found = sorted(_proposed(text or ""), key=lambda s: (s[1], order.index(s[0])))
    return [{"kind": kind, "start": a, "end": b, "score": _score(text, kind, a)} for kind, a, b in found]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``spans`` of personal data in each whole text.

    Patterns propose email and IP addresses, card, phone and bank account
    numbers; ranges, lengths and check digits confirm them; words just before a
    span move its score between 0 and 1.  Spans of different kinds may overlap.
    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  Null
    and empty texts have no spans; repeated rows are each reported.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in slices(batches, "text", 16_000_000):
            spans = [personal_spans(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id bigint, spans {SPANS}")


def redact(text: str | None, threshold: float = 0.4) -> str | None:
    """The text with each span that scores ``threshold`` or more replaced by its kind, such as ``[email]``."""
    if not text:
        return text
    parts, done = [], 0
    for span in personal_spans(text):
        if span["score"] < threshold:
            continue
        if span["start"] >= done:
            parts += [text[done : span["start"]], f"[{span['kind']}]"]
        done = max(done, span["end"])
    return "".join([*parts, text[done:]])


def redact_documents(documents: DataFrame) -> DataFrame:
    """The same rows and columns with personal data replaced in ``text`` and ``n_chars`` counted anew where it changed."""
    columns = documents.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 16_000_000):
            texts = [redact(t.as_py()) for t in batch.column("text")]
            yield batch.set_column(columns.index("text"), "text", pa.array(texts, pa.string()))

    if "n_chars" not in columns:
        return documents.mapInArrow(run, documents.schema)
    whole = max(columns, key=len) + "_is_whole"  # longer than any column's name
    marked = documents.withColumn(whole, F.length("text") == F.col("n_chars"))
    columns = marked.columns
    redacted = marked.mapInArrow(run, marked.schema)
    counted = F.when(F.col(whole), F.length("text").cast(documents.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return redacted.withColumn("n_chars", counted).drop(whole)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of the whole ``documents`` table: counts per kind, all spans with their scores, and a digest of the base kinds' spans."""
    found = find_personal_data(load(spark, data_dir, "documents"))
    counts = [_count(kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(F.encode(_listed(base), "UTF-8"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"), F.col("spans.score").alias("scores"))
