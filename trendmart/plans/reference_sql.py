"""Plain-SQL statements of what the jobs return, for checking them.

Each ``<job>.sql`` file beside this module states one job's result as DuckDB
SQL over the landed tables ``trending_rows`` and ``category_docs``. Shared
steps (the category items, the parsed and cleansed rows, the star tables in
natural order) are their own files and are prepended as common table
expressions, so every statement reads only the landed tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent

# Shared views, in dependency order.
SHARED_VIEWS = (
    "category_items",
    "parsed_snapshots",
    "cleansed_snapshots",
    "video_dim",
    "channel_dim",
    "category_dim",
    "region_dim",
    "date_dim",
    "natural_fact",
    "video_fact",
)


def _text(name: str) -> str:
    lines = (SQL_DIR / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.lstrip().startswith("--")).strip()


def available() -> list[str]:
    """Names of jobs that have a SQL statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The self-contained SQL statement for job ``name``."""
    body = _text(name)
    views = [v for v in SHARED_VIEWS if v != name]
    if name in SHARED_VIEWS:
        views = views[: SHARED_VIEWS.index(name)]
        body = f"SELECT * FROM ({body})"
    ctes = ",\n".join(f"{v} AS (\n{_text(v)}\n)" for v in views)
    if not ctes:
        return body
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
