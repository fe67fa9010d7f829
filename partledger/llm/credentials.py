"""Find secrets in texts, and link the parts of credentials that stand near each other.

Some parts tell a secret by themselves (strong): assigned passwords and tokens, access key
identifiers, long hexadecimal strings. Others are harmless alone (weak): a login name, a
random-looking string, an address. A weak part is reported only when the parts that make
it a usable credential stand in the same scope.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts belong to one scope when at most so many characters lie between them.
SCOPE_CHARS = 200

_VALUE = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGN = re.compile(rf"""(?i:password|passwd|secret|token|api_?key){_VALUE}([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LOGIN = re.compile(rf"""(?<![A-Za-z0-9])(?i:user(?:_?name)?|login|account|client_?id){_VALUE}([A-Za-z0-9._@-]{{3,}})""", re.ASCII)
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{32,}={0,2}")
_ADDRESS = re.compile(
    r"""(?:https?|(?<![A-Za-z])[A-Za-z][A-Za-z0-9+-]{0,30})://[^\s"'<>]+"""
    r"""|(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?::\d{1,5})?(?![\w.])""", re.ASCII)

#: Kinds in the order in which parts with the same start are listed; the first three are strong.
KINDS = ("assign", "access", "hex", "login", "random", "address")
SPANS = "array<struct<kind:string,start:long,end:long>>"


def strong_parts(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the parts that count alone. An assigned value has 6 characters or more."""
    parts = []
    folded = text.lower()
    if any(k in folded for k in ("passw", "secret", "token", "api_key", "apikey")):
        parts += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        parts += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    return parts + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]


def _near(parts: list[tuple[int, int, int]], others: list[tuple[int, int, int]], reach: int) -> np.ndarray:
    """For each of ``parts``, whether one of ``others`` lies within ``reach``: a join of sorted intervals."""
    if not parts or not others:
        return np.zeros(len(parts), bool)
    start = np.sort([p[0] for p in others])
    end = np.sort([p[2] for p in others])
    own = np.array([(p[0], p[2]) for p in parts])
    # Intervals that begin in time, less those that are over before.
    begun = np.searchsorted(start, own[:, 1] + reach, side="right")
    over = np.searchsorted(end, own[:, 0] - reach, side="left")
    return begun > over


def _apart(parts: list[tuple[int, int, int]], others: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Those of ``parts`` that overlap none of ``others``."""
    # Neighbours that only touch share no character: they would have to be one closer.
    return [p for p, overlaps in zip(parts, _near(parts, others, -1), strict=True) if not overlaps]


def linked_parts(text: str, strong: list[tuple[int, int, int]], reach: int = SCOPE_CHARS) -> list[tuple[int, int, int]]:
    """Weak parts whose complements are in scope.

    A login needs a secret, a random-looking string needs an identifier, and an address
    needs both. An access key or a login identifies; all other parts but addresses are secrets.
    """
    logins = _apart([(m.start(), 3, m.end()) for m in _LOGIN.finditer(text)], strong)
    identifiers = [p for p in strong if p[1] == 1] + logins
    if not identifiers:
        return []
    # A login name that looks random is no secret to itself.
    random = _apart([(m.start(), 4, m.end()) for m in _RANDOM.finditer(text)], strong + logins)
    random = [p for p, ok in zip(random, _near(random, identifiers, reach), strict=True) if ok]
    secrets = [p for p in strong if p[1] != 1] + random
    logins = [p for p, ok in zip(logins, _near(logins, secrets, reach), strict=True) if ok]
    identifiers = [p for p in strong if p[1] == 1] + logins
    addresses = _apart([(m.start(), 5, m.end()) for m in _ADDRESS.finditer(text)], strong)
    both = _near(addresses, identifiers, reach) & _near(addresses, secrets, reach)
    return logins + random + [p for p, ok in zip(addresses, both, strict=True) if ok]


def find_credentials(documents: DataFrame, reach: int = SCOPE_CHARS) -> DataFrame:
    """``doc_id`` and the ``spans`` of secrets of every document (doc_id, text).

    A span has a ``kind`` and runs from ``start`` up to ``end`` in code points, counted from 0;
    spans are in the order of start, then kind. A null or empty text has none. Repeated rows
    each give a row; other columns are ignored.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = []
            for value in batch.column("text"):
                text = value.as_py() or ""
                strong = strong_parts(text)
                spans.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(strong + linked_parts(text, strong, reach))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, spans {SPANS}")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_digests(found: DataFrame) -> DataFrame:
    """Counts of the strong kinds per document, a digest of their spans, and all spans as text."""
    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    strong = F.filter("spans", lambda s: s["kind"].isin(*KINDS[:3]))
    return found.select("doc_id", *[count(k) for k in KINDS[:3]],
                        F.sha2(_listed(strong).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
