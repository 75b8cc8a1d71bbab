"""Secret scans: known key formats, and strings whose characters look random.

Three patterns find the formats (assignments to password-like names, access key
ids, long hex strings). The entropy scan then slides a window over every other
long unbroken string and keeps the stretches where the window's Shannon entropy
reaches the limit of its character class. An allow-list takes out harmless
strings that look random, such as UUIDs and documented example keys, and plain words
and numbers between separators are no keys, so links, paths and file names are left
alone; what stands beside any of these, or beside a known format, is scanned all the same.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.text import documents, map_rows, map_slices
from tallyframe.sources.tables import read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "entropy")

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
SEPARATORS = "+/_=-"
PIECE = re.compile(r"[^+/_=-]+")
# Numbers, and words in one case or in camel case with a short number behind: links, paths and file names are made of them.
PLAIN = re.compile(r"[0-9]+|(?:[A-Z]+|[a-z]*(?:[A-Z][a-z]{2,}+)*+)[0-9]{0,4}")
# Most characters of plain pieces and separators inside one key.
GAP = 5
WINDOW = 20
# Character classes, narrowest first, with the bits of entropy a window must reach.
CLASSES = ((re.compile(r"[0-9A-Fa-f-]+"), 3.0), (re.compile(r"[A-Za-z0-9]+"), 3.6), (re.compile(r".+"), 3.7))
ALLOWED = (
    r"[0-9A-Fa-f]{8}-(?:[0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}",  # UUIDs
    r"wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",
    r"[A-Za-z0-9]*(?:EXAMPLE|example)[A-Za-z0-9]*",
    r"[A-Za-z0-9]*(?:0123456789|abcdefgh|ABCDEFGH)[A-Za-z0-9]*",  # alphabets
)

_PLOGP = [0.0] + [c * math.log2(c) for c in range(1, WINDOW + 2)]

SPANS = "array<struct<kind string, start int, end int>>"


def random_stretches(candidate: str, limit: float, window: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Maximal stretches covered by windows whose entropy reaches ``limit`` bits.

    The window's character counts, and the sum of c·log2(c) over them, change by
    one character entering and one leaving at each step.
    """
    counts: dict[str, int] = {}
    total, start, end = 0.0, -1, -1
    for i, c in enumerate(candidate):
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += _PLOGP[n + 1] - _PLOGP[n]
        if i >= window:
            old = candidate[i - window]
            n = counts[old]
            counts[old] = n - 1
            total += _PLOGP[n - 1] - _PLOGP[n]
        if i >= window - 1 and math.log2(window) - total / window >= limit - 1e-9:
            if start >= 0 and i - window + 1 > end:
                yield start, end
                start = -1
            if start < 0:
                start = i - window + 1
            end = i + 1
    if start >= 0:
        yield start, end


def allow_list(allowed: tuple[str, ...]) -> re.Pattern[str]:
    """Finds the allowed strings where separators or nothing stand around them."""
    return re.compile(rf"(?<![A-Za-z0-9])(?:{'|'.join(f'(?:{x})' for x in allowed) or '(?!)'})(?![A-Za-z0-9])")


def unexplained(text: str, start: int, end: int, known: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """What the known spans leave of a candidate, without the separator next to each."""
    for a, b in sorted(known):
        if a < end and start < b:
            yield start, a - (a > start and text[a - 1] in SEPARATORS)
            start = max(start, b + (b < end and text[b] in SEPARATORS))
    yield start, end


def unnamed(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """The stretches of a candidate outside its plain words and numbers.

    Short plain pieces between two others stay: random keys may hold separators.
    """
    first = last = -1
    for m in PIECE.finditer(text, start, end):
        if PLAIN.fullmatch(m[0]):
            continue
        if first >= 0 and m.start() - last > GAP:
            yield first, last
            first = -1
        first, last = (m.start() if first < 0 else first), m.end()
    if first >= 0:
        yield first, last


def secret_spans(text: str, allowed: re.Pattern[str]) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of every secret, in code points, by start and then kind."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    known = [(a, b) for a, _, b in found]
    for m in CANDIDATE.finditer(text):
        inside = [(a, b) for a, b in known if a < m.end() and m.start() < b]
        inside += [x.span() for x in allowed.finditer(text, *m.span()) if x[0]]
        for start, end in (x for rest in unexplained(text, *m.span(), inside) for x in unnamed(text, *rest)):
            string = text[start:end]
            # Words and numbers are no keys: a key mixes letters and digits.
            if len(string) < WINDOW or not any(c.isdigit() for c in string) or not any(c.isalpha() for c in string):
                continue
            limit = next(bits for kind, bits in CLASSES if kind.fullmatch(string))
            found += [(start + a, "entropy", start + b) for a, b in random_stretches(string, limit)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[1]), x[2]))


def find_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``(doc_id, spans)`` for every row: kind, start and end of each secret in code points.

    Null and empty texts have no spans. ``allowed`` holds patterns of strings
    between separators that the entropy scan passes over, and these alone; the
    three formats always count.
    """

    def one_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        known = allow_list(allowed)
        spans = [
            [{"kind": k, "start": a, "end": b} for a, k, b in secret_spans(t, known)]
            for t in batch.column("text").to_pylist()
        ]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.record_batch([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return map_slices(documents(docs), one_slice, f"doc_id bigint, spans {SPANS}")


def redact_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED, mark: str = "[secret]") -> DataFrame:
    """All rows and columns of ``docs``, each secret in ``text`` replaced by ``mark``; null texts stay null."""

    def redacted(text: str | None, known: re.Pattern[str]) -> str | None:
        if text is None:
            return None
        parts, at = [], 0
        for start, _, end in secret_spans(text, known):
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def one_slice(batch: pa.RecordBatch) -> pa.Array:
        known = allow_list(allowed)
        return pa.array([redacted(t, known) for t in batch.column("text").to_pylist()], pa.string())

    return map_rows(docs, one_slice, "text")


def _joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def find_secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: counts by format, a digest of the format spans, and every span."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(_joined(F.filter("spans", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )
