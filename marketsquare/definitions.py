"""Plain SQL definitions of the queries, in DuckDB's dialect.

They state a result without regard for scale, and the tests compare each query with its definition. Each lies
in the ``sql`` folder beside the query's code, under the query's name. A first line such as
``-- uses: valid_prices as prices, series_summary`` lists the tables and definitions that it builds on.
"""

import re
from collections.abc import Callable
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(query: Callable) -> bool:
    """Whether SQL states the query's result; it cannot for estimates and learnt models."""
    return query.__name__ in _SQL_FILES


def build_sql(query: Callable | str) -> str:
    """One self-contained statement for a query, or for a shared definition given by name."""
    steps: dict[str, str] = {}

    def add(name: str) -> None:
        if name in steps:
            return
        text = _SQL_FILES[name].read_text(encoding="utf-8")
        if uses := re.match(r"-- uses: (.+)\n", text):
            for used, alias in re.findall(r"(\w+)(?: as (\w+))?", uses[1]):
                if used in _SQL_FILES:
                    add(used)
                if alias:
                    steps[alias] = f"SELECT * FROM {used}\n"
        steps[name] = text[uses.end() :] if uses else text

    wanted = query if isinstance(query, str) else query.__name__
    add(wanted)
    definitions = ",\n".join(f"{name} AS (\n{text})" for name, text in steps.items())
    return f"WITH {definitions}\nSELECT * FROM {wanted}"
