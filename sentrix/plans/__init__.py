"""Jobs composed from the operators; each takes ``(spark, data_dir)``.

``sql/`` holds reference SQL for jobs whose result can be stated in plain
SQL over the input tables; tests evaluate it with DuckDB and compare.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``sql/<name>.sql``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
