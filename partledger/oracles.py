"""Reference SQL (DuckDB dialect) stating what some queries return.

Each query's SQL is a ``.sql`` file next to the module that implements the query,
named after the query. Shared steps (the staged messages, the conformed events,
the warehouse build) are CTE lists in their own files, marked ``-- provides:``;
a query file names the step it builds on with ``-- requires:`` and may continue
the CTE list with a leading comma. The input tables are expected as views under
their own names (``status_log``, ``order_messages``, ``known_components``, ...).
Tests run the SQL and the Spark job on the same tables and compare the results.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGES = ("partledger.sources", "partledger.operators", "partledger.plans")


def _header(text: str, key: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith(f"-- {key}:"):
            return [x.strip() for x in line.split(":", 1)[1].split(",") if x.strip()]
    return []


def _files() -> dict[str, str]:
    found: dict[str, str] = {}
    for package in SQL_PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[:-4]] = entry.read_text()
    return found


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.startswith("-- ")).strip()


def _prelude(files: dict[str, str], steps: list[str], seen: list[str]) -> list[str]:
    for step in steps:
        if step in seen:
            continue
        _prelude(files, _header(files[step], "requires"), seen)
        seen.append(step)
    return seen


def all_sql() -> dict[str, str]:
    """Every reference query shipped with the package, by query name, ready to run."""
    files = _files()
    out: dict[str, str] = {}
    for name, text in files.items():
        if _header(text, "provides"):
            continue
        body = _body(text)
        steps = _prelude(files, _header(text, "requires"), [])
        if not steps:
            out[name] = body + "\n"
            continue
        ctes = ",\n".join(_body(files[s]) for s in steps)
        joiner = "\n" if body.startswith(",") else "\n"
        out[name] = "WITH " + ctes + joiner + body + "\n"
    return out
