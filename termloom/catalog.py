"""Registry of jobs by name, used by the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from termloom.plans.audits import jobs as audits
from termloom.plans.calendars import jobs as calendars
from termloom.plans.estimates import jobs as estimates
from termloom.plans.intake import jobs as intake
from termloom.plans.scheduling import jobs as scheduling
from termloom.plans.scheduling import leave
from termloom.plans.timetables import exports, history, updates, uploads
from termloom.plans.timetables import jobs as timetables
from termloom.plans.usage import jobs as usage
from termloom.streaming import jobs as streaming

_MODULES = (
    timetables,
    exports,
    uploads,
    updates,
    history,
    intake,
    calendars,
    audits,
    usage,
    scheduling,
    leave,
    estimates,
    streaming,
)

# A job is any public function defined in one of these modules whose first parameters are (spark, inputs).
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "inputs"]
}
