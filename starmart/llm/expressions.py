"""Small helpers for SQL expression texts."""

from __future__ import annotations


def quoted(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def listed(texts: list[str]) -> str:
    """Comma-separated SQL string literals."""
    return ", ".join(map(quoted, texts))


def let(name: str, value: str, body: str) -> str:
    """SQL that evaluates ``value`` once and uses it by name in ``body``."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"
