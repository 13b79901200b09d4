"""Reference DuckDB queries that compute each job's expected output from the input tables, for tests.

Each file is named after its job. A `-- uses: a, b` line declares the other files it depends on.
"""

import re
from collections.abc import Iterable, Sequence
from pathlib import Path

SQL_FOLDER = Path(__file__).parent


def load_job_statements(
    job_names: Iterable[str], sql_dirs: Sequence[Path] = (SQL_FOLDER,)
) -> dict[str, str]:
    """Return a standalone query for each job with a SQL file, inlining its dependencies as CTEs."""
    sql_by_name = {
        path.stem: path.read_text()
        for sql_dir in sql_dirs
        for path in sql_dir.rglob("*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = re.findall(
            r"\w+",
            " ".join(re.findall(r"^-- uses:(.*)", sql_by_name[name], re.MULTILINE)),
        )
        return [
            *(
                cte_name
                for dep in direct_deps
                for cte_name in resolve_dependencies(dep)
            ),
            name,
        ]

    def build_statement(job: str) -> str:
        ctes = ",\n".join(
            f"{name} AS (\n{sql_by_name[name]})"
            for name in dict.fromkeys(resolve_dependencies(job))
        )
        return f"WITH {ctes}\nSELECT * FROM {job}"

    return {job: build_statement(job) for job in job_names if job in sql_by_name}
