"""Labelled spans of a text as short strings: ``kind:start:end``, ordered by start, then by the order of kinds."""

from __future__ import annotations

Span = tuple[str, int, int]


def joined(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """All spans as one comma-joined string; offsets are in code points, ends exclusive."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2])))


def overlaps(span: Span, others: list[Span]) -> bool:
    return any(span[1] < end and start < span[2] for _, start, end in others)
