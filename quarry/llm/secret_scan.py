"""Secrets in texts: assigned values, access keys and hex strings, plus linked multipart credentials.

Three strong patterns are reported wherever they match.  Weaker strings -- a
client id, a long mixed-case string, a service address -- mean little alone.
They are parts of a credential, so each is reported only when complementary
parts stand close by in the same paragraph: the parts of a document are joined
on the overlap of their intervals, widened by ``reach`` characters.

Which weak part needs what:

* a weak identifier needs a strong secret; a weak secret a strong identifier;
* a weak identifier and a weak secret need each other and an endpoint;
* an endpoint needs an identifier and a secret.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.common import text_slices

# Strong patterns in report order; (?a) keeps the letters matched in either case to ASCII.
STRONG = {
    "assign": re.compile(
        r"(?ai:(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+))"
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
ASSIGNED_LEAST = 6

# Weak parts: what they are part of, and where the part itself stands in the match.
WEAK = {
    "identifier": re.compile(r"(?ai:\b(?:client|account|access_?key|user)_?(?:id|name)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9@._-]{4,}))"),
    "key": re.compile(r"(?<![A-Za-z0-9+/_-])((?=[A-Za-z0-9+/]*[a-z])(?=[A-Za-z0-9+/]*[A-Z])(?=[A-Za-z0-9+/]*[0-9])[A-Za-z0-9+/]{32,}+)(?![A-Za-z0-9+/_-])"),
    "endpoint": re.compile(r"(?ai:\b(?:https?|jdbc:[a-z]+|postgres|mysql|redis|amqp|mongodb)://([A-Za-z0-9.-]+(?::[0-9]+)?))"),
}
KINDS = [*STRONG, *WEAK]
ROLE = {"assign": "secret", "hex": "secret", "access": "identifier", "identifier": "identifier", "key": "secret",
        "endpoint": "endpoint"}
PARAGRAPH_END = re.compile(r"\n[ \t]*\n")

FINDINGS = "array<struct<kind:string,start:int,end:int,linked:boolean>>"


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 200) -> DataFrame:
    """All secrets of every row's whole text.

    Returns ``<id_col>`` and ``findings``: kind, start and end (code points,
    end exclusive) and whether the finding is a weak part reported for the
    parts around it, ordered by start and then kind.  A null or empty text has
    no findings; repeated rows are scanned each; other columns are ignored.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    out_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("linked", pa.bool_())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [find_secrets(text or "", reach) for text in batch.column("text").to_pylist()]
            listed = [[{"kind": k, "start": s, "end": e, "linked": w} for s, k, e, w in row] for row in found]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(listed, out_type)], names=["id", "findings"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {kind}, findings {FINDINGS}").withColumnRenamed("id", id_col)


def find_secrets(text: str, reach: int = 200) -> list[tuple[int, str, int, bool]]:
    """Findings of one text as (start, kind, end, linked), in report order."""
    strong = []
    for kind, pattern in STRONG.items():
        for match in pattern.finditer(text):
            if kind != "assign" or match.end(1) - match.start(1) >= ASSIGNED_LEAST:
                strong.append((match.start(), kind, match.end(), False))
    found = strong + linked_parts(text, strong, reach)
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[1])))


def linked_parts(text: str, strong: list[tuple[int, str, int, bool]], reach: int) -> list[tuple[int, str, int, bool]]:
    """Weak parts of ``text`` that stand in one scope with the parts that complete them."""
    taken: list[tuple[int, int]] = []  # by strong findings, which may lie inside each other
    for start, end in sorted((start, end) for start, _, end, _ in strong):
        if not taken or end > taken[-1][1]:
            taken.append((start, end))
    weak = []
    # Without an identifier or a secret nearby an endpoint is just a link, so its pattern runs last.
    for kind in ("identifier", "key", "endpoint"):
        if kind == "endpoint" and not weak and not strong:
            break
        for match in WEAK[kind].finditer(text):
            start, end = match.span(1)
            at = bisect_left(taken, (end,)) - 1
            if at < 0 or taken[at][1] <= start:
                weak.append((start, kind, end, True))
    if not weak:
        return []
    breaks = [match.start() for match in PARAGRAPH_END.finditer(text)]
    near = {True: _Parts(strong), False: _Parts(weak)}

    def kept(part: tuple[int, str, int, bool]) -> bool:
        start, kind, end, _ = part
        at = bisect_right(breaks, start)
        low = max(start - reach, breaks[at - 1] if at else 0)
        high = min(end + reach, breaks[at] if at < len(breaks) else len(text))
        has = lambda role, is_strong: near[is_strong].overlap(role, low, high)
        if kind == "endpoint":
            return all(has(role, True) or has(role, False) for role in ("identifier", "secret"))
        other = "secret" if kind == "identifier" else "identifier"
        return has(other, True) or has(other, False) and has("endpoint", False)

    return [part for part in weak if kept(part)]


class _Parts:
    """Intervals by role, sorted by start, for overlap joins; intervals of one kind never overlap each other."""

    def __init__(self, parts: list[tuple[int, str, int, bool]]):
        self.by_kind: dict[str, list[tuple[int, int]]] = {}
        for start, kind, end, _ in sorted(parts):
            self.by_kind.setdefault(kind, []).append((start, end))

    def overlap(self, role: str, low: int, high: int) -> bool:
        for kind, spans in self.by_kind.items():
            if ROLE[kind] == role:
                at = bisect_left(spans, (high,)) - 1
                if at >= 0 and spans[at][1] > low:
                    return True
        return False
