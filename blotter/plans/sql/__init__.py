"""Reference SQL for the warehouse relations and reports.

Each ``<name>.sql`` file holds one SELECT that states in plain SQL what the
relation of that name contains. Its first line lists the relations it reads
(``-- reads: a, b``); ``reference_sql`` inlines those as common table
expressions, so the composed text runs on any SQL engine (DuckDB is used in
the tests) with only the input tables (``crime_reports``, ``report_feed``)
registered. The SQL is the specification the Spark jobs are tested against.

A file may also carry ``-- over: <table> = <relation>``: its inputs are then
computed over ``<relation>`` in place of the input table ``<table>`` (for
example, the snapshot over the landing table with the feed merged in).
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent
# Input tables: read directly, never inlined.
BASE_TABLES = {"crime_reports", "report_feed", "export_files", "census_blocks"}


@cache
def _source(name: str) -> tuple[tuple[str, ...], str]:
    text = (_HERE / f"{name}.sql").read_text()
    first, _, rest = text.partition("\n")
    if not first.startswith("-- reads:"):
        raise ValueError(f"{name}.sql must start with a '-- reads:' line")
    reads = tuple(r.strip() for r in first[len("-- reads:"):].split(",") if r.strip())
    return reads, rest.strip().rstrip(";")


def available() -> list[str]:
    """Names of all relations with reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


@cache
def _over(name: str) -> tuple[str, str] | None:
    for line in (_HERE / f"{name}.sql").read_text().splitlines():
        m = re.match(r"--\s*over:\s*(\w+)\s*=\s*(\w+)", line)
        if m:
            return m.group(1), m.group(2)
    return None


def reference_sql(name: str) -> str:
    """The self-contained SQL for ``name``, its inputs inlined as CTEs."""
    over = _over(name)
    if over is not None:
        table, relation = over
        inner = re.sub(rf"\b{table}\b", "__over_input", _compose(name))
        return f"with __over_input as (\n{reference_sql(relation)}\n)\nselect * from (\n{inner}\n) q"
    return _compose(name)


def _compose(name: str) -> str:
    order: list[str] = []

    def visit(n: str) -> None:
        if n in BASE_TABLES or n in order:
            return
        for dep in _source(n)[0]:
            visit(dep)
        order.append(n)

    visit(name)
    ctes = [f"{n} as (\n{_source(n)[1]}\n)" for n in order[:-1]]
    body = _source(name)[1]
    if not ctes:
        return body
    code = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--"))
    if code.lstrip().lower().startswith("with"):
        body = f"select * from (\n{body}\n) q"
    return "with " + ",\n".join(ctes) + "\n" + body
