"""Secret scans: find credentials in texts, and link the parts of those that come in several.

Some secrets are plain by themselves: assignments such as ``password = ...``, access key ids and long
hexadecimal strings.  Others can't be told from ordinary text alone: a user name, a server address or
a random-looking string.  Such a weak candidate is reported only if a part that complements it lies
within the same scope, a stretch of text around it: a random string beside an access key id is its secret.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import ship_library
from tarmac.sources.tables import read_table

#: Kinds in the order in which spans of the same start are listed.
KINDS = ("assign", "access", "hex", "secret", "endpoint", "user")
SCOPE = 200

_ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS = r"AKIA[A-Z0-9]{16,}"
_HEX = r"[0-9a-f]{24,}"
#: Weak candidates: 40 characters as in secret keys; addresses with a scheme or a port; user names.
_SECRET = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
_ENDPOINT = r"\b[a-z][a-z0-9+]{1,15}://[A-Za-z0-9.-]+(?::[0-9]{2,5})?|(?<![@\w.-])[a-z0-9-]+(?:\.[a-z0-9-]+)+:[0-9]{2,5}\b"
_USER = r"""\b(?i:user(?:name)?|login|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)"""
_PATTERNS = {kind: re.compile(p, re.ASCII) for kind, p in
             zip(KINDS, (_ASSIGN, _ACCESS, _HEX, _SECRET, _ENDPOINT, _USER))}
#: The kinds of which one must lie near a weak candidate for it to be reported.
_COMPLEMENTS = {"secret": ("access", "user"), "endpoint": ("assign", "access", "hex", "secret"),
                "user": ("assign", "hex", "secret")}
#: What a text must hold to have any plain secret, or a user name with a secret.
_ANY = r"(?i:password|passwd|secret|token|api_?key|user|login|account)|AKIA|[0-9a-f]{24}"


class Span(NamedTuple):
    start: int
    kind: int
    end: int

def plain_secrets(text: str) -> list[Span]:
    """Secrets that need no other part, by start and kind."""
    found = [Span(m.start(), 0, m.end()) for m in _PATTERNS["assign"].finditer(text) if len(m[2]) >= 6]
    found += [Span(m.start(), k, m.end()) for k in (1, 2) for m in _PATTERNS[KINDS[k]].finditer(text)]
    return sorted(found)


class Intervals:
    """Spans that can be asked whether any of them meets a stretch of text."""

    def __init__(self, spans: list[Span]):
        self.starts, self.ends = sorted(s.start for s in spans), sorted(s.end for s in spans)

    def meet(self, start: int, end: int) -> bool:
        """More spans begin before ``end`` than are over by ``start``."""
        return bisect_left(self.starts, end) > bisect_right(self.ends, start)


def linked_parts(text: str, plain: list[Span], scope: int = SCOPE) -> list[Span]:
    """Weak candidates with a part that complements them within ``scope`` characters.

    Those that overlap a plain secret belong to it and are left out.
    """
    taken = Intervals(plain)
    weak = [Span(m.start(), k, m.end()) for k in range(3, len(KINDS)) for m in _PATTERNS[KINDS[k]].finditer(text)
            if not taken.meet(m.start(), m.end())]
    partners = {kind: Intervals([s for s in plain + weak if KINDS[s.kind] in others])
                for kind, others in _COMPLEMENTS.items()}
    return sorted(s for s in weak if partners[KINDS[s.kind]].meet(s.start - scope, s.end + scope))


def find_credentials(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Add ``plain`` and ``linked`` to ``docs``, by its column ``text``; columns of these names are replaced.

    Both are arrays of ``start, kind, end`` in characters, the end exclusive, sorted by start and the
    order of :data:`KINDS`.  They are empty for NULL and for texts without secrets.
    """
    ship_library(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("plain", "linked")]
    spans = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))

    def rows(found: list[Span]) -> list[dict]:
        return [{"start": s.start, "kind": KINDS[s.kind], "end": s.end} for s in found]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            plain: list[list] = [[] for _ in range(len(texts))]
            linked: list[list] = [[] for _ in range(len(texts))]
            for n in pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, _ANY), False)).to_pylist():
                text = texts[n].as_py()
                found = plain_secrets(text)
                plain[n] = rows(found)
                linked[n] = rows(linked_parts(text, found, scope))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(plain, spans), pa.array(linked, spans)],
                                             names=[*kept, "plain", "linked"])

    empty = F.from_json(F.lit("[]"), "array<struct<start: bigint, kind: string, end: bigint>>")
    fields = docs.select(*[F.col(f"`{c}`") for c in kept], empty.alias("plain"), empty.alias("linked")).schema
    return docs.mapInArrow(scan, fields)


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span replaced by a mark; spans that overlap become one mark."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))
    done = F.aggregate(F.array_sort(spans), start, lambda s, x: F.when(x["start"] < s["at"], F.struct(
        s["text"].alias("text"), F.greatest(s["at"], x["end"]).alias("at"))).otherwise(F.struct(
            F.concat(s["text"], F.substring(text, (s["at"] + 1).cast("int"), (x["start"] - s["at"]).cast("int")), F.lit(mark))
            .alias("text"), x["end"].alias("at"))))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))


def listed(spans: Column) -> Column:
    """Spans as one string: ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: how many of each plain kind, a digest of these, and all spans."""
    found = find_credentials(read_table(spark, root, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    order = F.array(*[F.lit(k) for k in KINDS])
    key = lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("order"),
                             s["kind"].alias("kind"), s["end"].alias("end"))
    every = F.array_sort(F.transform(F.concat("plain", "linked"), key))
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed(F.col("plain")), 256).alias("base_sha256"),
                        listed(every).alias("spans"))
