"""Reference SQL over the input tables for each job's output with default parameters.

These queries are used to test the jobs, so they favour clarity and correctness over performance.
Each file is named after its job and may use the CTEs in ``_shared.sql``.
"""

from importlib.resources import files


def get_sql_queries() -> dict[str, str]:
    """Return a self-contained DuckDB query for each job that has one, keyed by job name."""
    sql_dir = files(__name__)
    shared_ctes = sql_dir.joinpath("_shared.sql").read_text(encoding="utf-8")
    return {
        file.name.removesuffix(
            ".sql"
        ): f"{shared_ctes}SELECT * FROM (\n{file.read_text('utf-8')})"
        for file in sorted(sql_dir.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql") and not file.name.startswith("_")
    }
