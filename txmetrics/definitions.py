"""Reference SQL definitions of the jobs, in the DuckDB dialect.

Each `<job>.sql` is stored next to the job's code. It serves as documentation and an independent
correctness check, and is not optimized for scale. `$other_job` references another job's result.
"""

from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent


def list_sql_jobs() -> set[str]:
    """Return the job names accepted by `load_sql_definition`."""
    return {path.stem for path in _PACKAGE_DIR.rglob("*.sql")}


def load_sql_definition(job: str) -> str:
    """Load the SQL for `job` with dependencies inlined. It reads views named after the input tables."""
    path = next(_PACKAGE_DIR.rglob(f"{job}.sql"), None)
    if path is None:
        raise KeyError(f"{job} has no SQL definition")
    template = Template(path.read_text(encoding="utf-8"))
    return template.substitute(
        {
            name: f"(\n{load_sql_definition(name)})"
            for name in template.get_identifiers()
        }
    )
