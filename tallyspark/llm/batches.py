"""Cutting a column of texts into slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


def slices(texts: Iterable[str | None], chars: int = 2_000_000) -> Iterator[list[str]]:
    """Consecutive texts, null as empty, in lists of about ``chars`` characters or one longer text."""
    own: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if own and size + len(text) > chars:
            yield own
            own, size = [], 0
        own.append(text)
        size += len(text)
    if own:
        yield own
