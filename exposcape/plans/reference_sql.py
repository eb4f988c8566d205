"""Reference SQL (DuckDB dialect) that states what some jobs return.

The statements live in ``sql/`` beside this module, one file per result. They
are brute-force restatements used to test the Spark plans on small tables,
not code paths of the jobs. ``{{monthly_series}}`` and ``{{valid_readings}}`` inside a
statement stand for those shared queries.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")

# Statements other statements embed, written as {{name}}.
_SHARED = ["cv_estimates", "monthly_series", "valid_readings"]


def reference_sql(name: str) -> str:
    """The reference statement ``sql/<name>.sql`` with shared parts filled in."""
    text = _strip_comments((_DIR / f"{name}.sql").read_text())
    for part in _SHARED:
        marker = "{{" + part + "}}"
        if marker in text:
            text = text.replace(marker, reference_sql(part))
    return text


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def available() -> list[str]:
    """Names of all reference statements."""
    return sorted(p.stem for p in _DIR.glob("*.sql"))
