"""Assembling reference SQL texts from named common table expressions.

The reference SQL of each query is written for DuckDB over the raw source
tables and is used by the tests as an independent statement of the result.
"""

from __future__ import annotations


def with_ctes(body: str, ctes: list[tuple[str, str]]) -> str:
    """``WITH name AS (sql), ... body``; later CTEs may use earlier ones."""
    seen: dict[str, str] = {}
    for name, sql in ctes:
        seen.setdefault(name, sql)
    parts = [f"{name} AS (\n{sql.strip()}\n)" for name, sql in seen.items()]
    body = body.strip()
    if body[:4].upper() == "WITH":
        # The body's own CTEs continue the list.
        return "WITH " + ",\n".join(parts) + ",\n" + body[4:].lstrip()
    return "WITH " + ",\n".join(parts) + "\n" + body
