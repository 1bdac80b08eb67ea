"""Find credentials in documents, linking parts that only mean something together.

Labelled secrets, cloud access ids and long hexadecimal strings count on their
own. Other parts are weak: a bare random string may be anything and an address
is rarely secret. They are reported when the parts that complete them stand in
the same scope, the text around them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256

from pyspark.sql import DataFrame

from changeaudit.llm.batches import map_texts

#: Spans that count on their own, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "bare", "endpoint")
#: Characters between two parts of one credential at most.
SCOPE = 400

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: A random-looking string without a label: 40 characters of base64, with digits and letters of both cases.
_BARE = re.compile(r"(?<![A-Za-z0-9+/])(?=[^0-9]{0,39}[0-9])(?=[^A-Z]{0,39}[A-Z])(?=[^a-z]{0,39}[a-z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])")
_ENDPOINT = re.compile(r"""https?://[^\s"'<>]+""")

Span = tuple[int, int, int]


def own_spans(text: str) -> list[Span]:
    """Spans that count on their own, as (start, place of the kind in ``KINDS``, end)."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _near(parts: list[Span], others: list[Span], scope: int) -> list[Span]:
    """The parts that have one of the others within their scope, by a search among the others' sorted starts.

    The others must not overlap each other, so that their ends are sorted too.
    """
    starts, ends = [o[0] for o in others], [o[2] for o in others]
    return [p for p in parts if bisect_left(ends, p[0] - scope) < bisect_left(starts, p[2] + scope + 1)]


def linked_spans(text: str, own: list[Span], scope: int = SCOPE) -> list[Span]:
    """Weak parts completed by others: bare secrets near an access id, and addresses near both an id and a secret."""
    ids = [s for s in own if s[1] == 1]
    if not ids:
        return []
    bare = _near([(m.start(), 3, m.end()) for m in _BARE.finditer(text)], ids, scope)
    addresses = _near([(m.start(), 4, m.end()) for m in _ENDPOINT.finditer(text)], ids, scope)
    completed = {a for kind in (0, 2) for a in _near(addresses, [s for s in own if s[1] == kind], scope)}
    return [*bare, *completed.union(_near(addresses, bare, scope))]


def _listed(spans: list[Span]) -> str:
    return ",".join([f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans])


def _report(texts: list[str], scope: int) -> Iterator[tuple]:
    for text in texts:
        own = own_spans(text)
        counts = [sum(s[1] == kind for s in own) for kind in range(3)]
        yield *counts, sha256(_listed(own).encode()).hexdigest(), _listed(sorted(own + linked_spans(text, own, scope)))


def find_credentials(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", scope: int = SCOPE) -> DataFrame:
    """Credentials per document: counts of those that stand on their own, their digest, and all ``spans``.

    ``spans`` lists ``kind:start:end`` by start, then kind, in characters with
    an exclusive end. ``base_sha256`` digests the list without linked parts.
    Null, empty and clean texts have an empty list. Repeated rows give repeated
    results; other columns of ``docs`` play no part.
    """
    schema = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return map_texts(docs, id_column, text_column, schema, lambda texts: _report(texts, scope))
