"""Reference implementations of the jobs in DuckDB SQL.

Most jobs have a ``.sql`` file of the same name next to them. It defines the expected output as simply
as possible, without regard for scalability, and the tests compare the Spark job against it.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent
_DEFINITIONS = _PACKAGE / "definitions.sql"


def with_definitions(query: str) -> str:
    """Prepend the shared SQL definitions, such as ``quakes`` and ``series``, to a query."""
    return f"{_DEFINITIONS.read_text(encoding='utf-8')}SELECT * FROM (\n{query})"


def load_statements(directory: Path = _PACKAGE) -> dict[str, str]:
    """Load all SQL statements under a directory, keyed by file stem, with the shared definitions prepended."""
    paths = sorted(set(directory.rglob("*.sql")) - {_DEFINITIONS})
    return {
        path.stem: with_definitions(path.read_text(encoding="utf-8")) for path in paths
    }
