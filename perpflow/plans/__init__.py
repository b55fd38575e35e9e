"""Composed jobs: the feature matrix, incremental loads and audits."""

from pathlib import Path


def reference_sql(name: str) -> str:
    """DuckDB SQL kept beside the code of a job that states what it returns, by file name."""
    root = Path(__file__).resolve().parent.parent
    found = sorted(root.rglob(f"{name}.sql"))
    if not found:
        raise KeyError(f"no reference SQL named {name!r}")
    return found[0].read_text()


def reference_sql_names() -> list[str]:
    """Names of every reference SQL file in the package."""
    root = Path(__file__).resolve().parent.parent
    return sorted(p.stem for p in root.rglob("*.sql"))
