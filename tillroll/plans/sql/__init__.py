"""SQL restatements of the jobs, for checking them on another engine.

Each ``<job>.sql`` file states what the job of the same name returns, in
DuckDB SQL over the raw tables registered as views under their names.  Files
that build on shared definitions start with a ``-- uses:`` line naming the
shared CTE files to prepend: ``clean_lines`` (``clean``, ``purchases``) and
``rfm_tables`` (``rfm``, ``segs``, ``feats``, ``assigned``, ``named``,
``custseg``, ``view``) and ``basket_tables`` (``itemsets``, ``rules``).
"""

from __future__ import annotations

from importlib import resources

_SHARED = ("clean_lines", "rfm_tables", "basket_tables")


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def sql_names() -> list[str]:
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n not in _SHARED)


def reference_sql(name: str) -> str:
    """Complete SQL of a job, with the shared CTE files it names prepended."""
    body = _text(name)
    first, _, rest = body.partition("\n")
    if not first.startswith("-- uses:"):
        return body
    shared = [_text(s).split("\n", 1)[1].rstrip() for s in first[len("-- uses:"):].split()]
    rest = rest.lstrip()
    if rest.upper().startswith("WITH "):
        return "WITH " + ",\n".join(shared) + ",\n" + rest[5:]
    return "WITH " + ",\n".join(shared) + "\n" + rest
