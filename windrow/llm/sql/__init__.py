"""Reference implementations of the reports in DuckDB SQL, run over the same tables to verify results in tests."""

from importlib.resources import files


def get_report_sql(report_name: str) -> str:
    """Return the reference SQL for one of the reports in `plans`."""
    return (files(__name__) / f"{report_name}.sql").read_text("utf-8")
