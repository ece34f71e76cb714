"""End-to-end jobs. Each takes a SparkSession and the folder holding the raw
tables, returns its result as a DataFrame, and writes its reports when given
an output folder."""

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str | None:
    """The SQL (DuckDB dialect, over the raw tables registered as views under
    their own names) that states what query ``name`` returns with its default
    parameters, or None where the result cannot be stated in plain SQL."""
    for folder in (_HERE, _HERE.parent / "streaming"):
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    return None
