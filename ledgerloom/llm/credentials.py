"""Secrets in texts, with weak candidates confirmed by their other parts.

Some spans give themselves away: a value assigned to a name such as
``password``, an access key id, a long hexadecimal string. Others look like
many harmless strings: a mixed-case token, a user or client name, a service
address. Credentials come in parts that stand close together, so a weak
candidate is reported only if a span of each kind that completes it lies in
its scope, within ``SCOPE`` code points and no ``BREAK`` between.

The parts of one text are joined as intervals sorted by place: for each weak
candidate a binary search finds the nearest complementary part before and
after it. So a text with thousands of parts takes no pairwise comparison.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame

SCOPE = 300
#: A blank line ends a scope.
BREAK = "\n\n"

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
WEAK = {
    # A token of 32 or more characters with digits and letters of either case.
    "key": re.compile(r"(?<![A-Za-z0-9+/=_-])(?=[^\s]{0,40}[0-9])(?=[^\s]{0,40}[a-z])(?=[^\s]{0,40}[A-Z])[A-Za-z0-9+/_-]{32,}={0,2}"),
    "user": re.compile(r"(?i:user(?:name)?|login|client_?id|account)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9._@-]{3,}", re.ASCII),
    "endpoint": re.compile(r"(?i:[a-z][a-z0-9+.-]{1,15}://|(?:host|endpoint|server)[\"']?\x20*[:=]\x20*[\"']?)[A-Za-z0-9.-]+\.[A-Za-z0-9.-]+(?::\d+)?", re.ASCII),
}
#: Characters without which a kind cannot occur; a plain search for them is much faster than the pattern.
HINTS = {"user": (":", "="), "endpoint": ("://", "=", ":")}
BASE = ("assign", "access", "hex")
SECRET, IDENTIFIER = {"assign", "hex", "key"}, {"access", "user"}
#: For each weak kind the groups of kinds of which one span each must be in scope.
COMPLEMENTS = {"key": (IDENTIFIER,), "user": (SECRET,), "endpoint": (SECRET, IDENTIFIER)}

Span = tuple[int, int, str]


def base_spans(text: str) -> list[Span]:
    """Spans that are secrets by themselves, as (start, end, kind) in code points."""
    spans: list[Span] = []
    lowered = text.lower()
    if any(name in lowered for name in ASSIGN_NAMES):
        spans += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], BASE.index(s[2])))


def linked_spans(text: str, base: list[Span]) -> list[Span]:
    """Weak candidates whose complementary parts lie in the same scope."""
    weak = [
        (m.start(), m.end(), kind)
        for kind, pattern in WEAK.items()
        if any(hint in text for hint in HINTS.get(kind, ("",)))
        for m in pattern.finditer(text)
    ]
    taken = sorted((start, end) for start, end, _ in base)
    weak = [w for w in weak if not _overlaps(taken, w)]
    if not weak or len({kind for _, _, kind in [*base, *weak]}) < 2:
        return []
    parts = sorted([*base, *weak])
    starts = {kind: [p for p in parts if p[2] == kind] for kind in {p[2] for p in parts}}

    def near(span: Span, kinds: set[str]) -> bool:
        for kind in kinds & starts.keys():
            of_kind = starts[kind]
            at = bisect_left(of_kind, span)
            for other in of_kind[max(at - 1, 0) : at + 2]:
                first, second = sorted((span, other))
                if other != span and second[0] - first[1] <= SCOPE and BREAK not in text[first[1] : second[0]]:
                    return True
        return False

    return [span for span in sorted(weak) if all(near(span, kinds) for kinds in COMPLEMENTS[span[2]])]


def _overlaps(taken: list[tuple[int, int]], span: Span) -> bool:
    at = bisect_left(taken, (span[1], 0))
    return any(end > span[0] for _, end in taken[max(at - 3, 0) : at])


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            base = base_spans(text or "")
            every = sorted([*base, *linked_spans(text or "", base)], key=lambda s: (s[0], [*BASE, *WEAK].index(s[2])))
            kinds = [kind for _, _, kind in base]
            rows.append((*map(kinds.count, BASE), sha256(_joined(base).encode()).hexdigest(), _joined(every)))
        found = pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])
        yield pd.concat([batch[["doc_id"]].reset_index(drop=True), found], axis=1)


def credentials(docs: DataFrame) -> DataFrame:
    """Secrets per document.

    Returns ``doc_id, n_assign, n_access, n_hex``, ``spans`` (all spans as
    ``kind:start:end``, in order, joined by commas) and ``base_sha256``, the
    digest of that list without linked spans. Null and empty texts have none.
    """
    return docs.select("doc_id", "text").mapInPandas(
        _scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )
