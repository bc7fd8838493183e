"""Reference SQL (DuckDB dialect) stating what some jobs return, over the source tables
registered as views under their own names. Each file is named for what it computes; the tests
run it beside the Spark job and compare the rows."""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


# The extracts, which the files read as tables like the source tables.
EXTRACTS = {"potentials", "payment", "satisfaction", "active_customers"}

# Names the files use for the stored tables of other jobs.
TABLE_FILES = {
    "rfm_segmentation": "score_providers",
    "segmentation": "label_segments",
}


def _needs(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- needs:"):
            return [n.strip() for n in line[len("-- needs:"):].split(",") if n.strip()]
    return []


def reads_extracts(name: str) -> bool:
    """Whether the named file needs an extract, itself or through other jobs' tables."""
    return any(n in EXTRACTS or reads_extracts(TABLE_FILES.get(n, n)) for n in _needs(load(name)))


RUN_DATE = "2024-07-15"


def compose(name: str, as_of: str | None = None) -> str:
    """A self-contained statement: the named file with every table it needs defined before
    it as a common table expression, over the source tables and extracts. The files state the
    default run date; ``as_of`` restates them for another date."""
    text = _compose(name)
    return text if as_of is None else text.replace(RUN_DATE, as_of)


def _compose(name: str) -> str:
    order: list[str] = []

    def visit(table: str) -> None:
        for dep in _needs(load(TABLE_FILES.get(table, table))):
            if dep not in order and dep not in EXTRACTS:
                visit(dep)
                order.append(dep)

    visit(name)
    body = load(name).strip().rstrip(";")
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{load(TABLE_FILES.get(dep, dep)).strip().rstrip(';')}\n)"
                      for dep in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"
