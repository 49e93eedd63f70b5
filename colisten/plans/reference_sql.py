"""Reference SQL for the jobs, kept beside them as ``sql/<name>.sql``.

Each file states in plain SQL what one job returns, over views named like
the stored tables (``flat_entries``, ``slice_playlists``, ``log_lines``
...).  Bodies that use the clean flat tables (``valid_entries`` ...) are
prefixed with the row rules as common tables, so every statement is
self-contained.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "valid_flat_tables"


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PRELUDE)


def statement(name: str) -> str:
    """The complete SQL statement for one job."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    text = "\n".join(lines).strip()
    if "valid_" not in text or text.upper().startswith("WITH"):
        return text
    prelude = (SQL_DIR / f"{PRELUDE}.sql").read_text()
    prelude = "\n".join(ln for ln in prelude.splitlines() if not ln.lstrip().startswith("--"))
    if text.upper().startswith("SELECT"):
        return f"WITH {prelude.strip()}\n{text}"
    return f"WITH {prelude.strip()},\n{text}"
