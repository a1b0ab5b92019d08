"""Portable view definitions, with the source database qualifier removed."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

_IDENTIFIER_PATTERN = r'`(?:[^`]|``)+`|"(?:[^"]|"")+"|[\w$]+'
_TOKEN_PATTERN = re.compile(
    rf"'(?:[^'\\]|\\.)*'|--[^\n]*|/\*.*?\*/|({_IDENTIFIER_PATTERN})(\s*\.\s*)?|\S",
    re.DOTALL,
)

# Keywords after which a comma no longer introduces another table reference.
_CLAUSE_KEYWORDS = {"select", "where", "group", "having", "window", "order", "limit"}


@dataclass(frozen=True)
class View:
    """A view's ``query`` and the tables and views it ``reads`` in its own database, all with unqualified names."""

    query: str
    reads: tuple[str, ...]

    @classmethod
    def of(cls, sql: str, database: str, table_names: Collection[str]) -> View:
        """Parse the view defined by ``sql`` in ``database``, whose tables and views are ``table_names``."""
        query = _TOKEN_PATTERN.sub(
            lambda token: (
                ""
                if token[2] and _resolve_identifier(token[1], [database])
                else token[0]
            ),
            sql,
        )
        return cls(
            query,
            tuple(
                sorted({name for _, name in _find_table_references(query, table_names)})
            ),
        )

    @classmethod
    def noted_in(cls, metadata: Mapping[str, Any]) -> View | None:
        """Return the view stored under ``view`` in a table version's metadata, if any."""
        return (
            cls(metadata["view"]["query"], tuple(metadata["view"]["reads"]))
            if "view" in metadata
            else None
        )

    def over(self, qualify: Callable[[str], str]) -> str:
        """Return the query with each table reference replaced by ``qualify(name)``."""
        query = self.query
        for token, name in reversed(list(_find_table_references(query, self.reads))):
            query = query[: token.start()] + qualify(name) + query[token.end() :]
        return query


def _find_table_references(
    query: str, table_names: Collection[str]
) -> Iterator[tuple[re.Match[str], str]]:
    """Yield references to ``table_names`` that follow FROM, JOIN, or a comma or parenthesis in a FROM clause."""
    in_from, previous = [False], ""
    for token in (
        token
        for token in _TOKEN_PATTERN.finditer(query)
        if not token[0].startswith(("--", "/*"))
    ):
        word = token[0].lower()
        if word in ("(", ")"):
            in_from = (
                [*in_from, in_from[-1]] if word == "(" else in_from[:-1] or in_from
            )
        elif word == "from" or word in _CLAUSE_KEYWORDS:
            in_from[-1] = word == "from"
        elif (
            in_from[-1]
            and previous in ("from", "join", ",", "(")
            and (name := _resolve_identifier(token[0], table_names))
        ):
            yield token, name
        previous = word


def _resolve_identifier(identifier: str, names: Collection[str]) -> str | None:
    """Resolve an identifier to one of ``names``, preferring an exact match over a case-insensitive one."""
    quote = identifier[0]
    unquoted = (
        identifier[1:-1].replace(2 * quote, quote) if quote in '`"' else identifier
    )
    return (
        unquoted
        if unquoted in names
        else next((name for name in names if name.lower() == unquoted.lower()), None)
    )
