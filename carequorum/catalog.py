"""Job registry and lookup of each job's reference SQL."""

import inspect
from collections.abc import Callable
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame

from carequorum.plans.diagnoses import jobs as diagnoses
from carequorum.plans.doctors import jobs as doctors
from carequorum.plans.epidemics import jobs as epidemics
from carequorum.plans.loading import jobs as loading
from carequorum.plans.medicines import jobs as medicines
from carequorum.plans.merging import jobs as merging
from carequorum.plans.patients import jobs as patients
from carequorum.plans.privacy import jobs as privacy
from carequorum.plans.quality import jobs as quality
from carequorum.plans.report import jobs as report
from carequorum.plans.steps import jobs as steps
from carequorum.streaming import jobs as streaming

Job = Callable[..., DataFrame]

_MODULES = (
    report,
    loading,
    merging,
    quality,
    privacy,
    epidemics,
    diagnoses,
    doctors,
    patients,
    medicines,
    streaming,
    steps,
)

JOBS: dict[str, Job] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_reference_sql(job: Job) -> str | None:
    """Return a DuckDB query over the six tables that produces the same rows as the job.

    Reference queries favour readability over performance. Estimation and model jobs have no
    reference query, so the result is None for them.
    """
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    if not sql_path.is_file():
        return None
    shared_sql = (resources.files("carequorum.sources") / "terms.sql").read_text(
        "utf-8"
    )
    return f"{shared_sql}\nSELECT * FROM (\n{sql_path.read_text('utf-8')})"
