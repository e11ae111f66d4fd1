"""DuckDB reference queries, one file per job, over views named after the input tables.

The tests compare job output against these queries, which favor clarity over speed and share no code with the jobs.
"""

from importlib import resources

SHARED_DEFINITIONS = "shared_definitions"


def names() -> list[str]:
    """List the jobs that have a reference query."""
    filenames = (file.name for file in resources.files(__name__).iterdir())
    return sorted(
        {name.removesuffix(".sql") for name in filenames if name.endswith(".sql")}
        - {SHARED_DEFINITIONS}
    )


def load_statement(name: str) -> str:
    """Load a job's reference query with the shared definitions prepended."""
    shared_sql, job_sql = (
        resources.files(__name__).joinpath(f"{stem}.sql").read_text("utf-8")
        for stem in (SHARED_DEFINITIONS, name)
    )
    return f"{shared_sql}SELECT * FROM (\n{job_sql})"
