"""Ready-made reports and job runs over a data folder.

Each public function of the modules below takes a session and the folder that holds the tables listed in
`data`, and returns a DataFrame. Those that run a job keep its topics, checkpoints and tables in a
`runtime.scratch_folder`, and return what the job wrote, read back from there.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from windrow.plans import (
    actions,
    audits,
    estimates,
    history,
    ingestion,
    lateness,
    sessions,
    stored_tables,
    topics,
    window_jobs,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    window_jobs,
    topics,
    ingestion,
    stored_tables,
    history,
    lateness,
    audits,
    sessions,
    actions,
    estimates,
)


def catalog() -> dict[str, Plan]:
    """Every plan by its name."""
    return {
        name: plan
        for module in _MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }
