"""Registry of plans, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from assayline.plans import (
    business,
    estimates,
    gold,
    ingest,
    predictions,
    quality,
    risk,
    silver,
    storage,
    user_streams,
)

_MODULES = (
    ingest,
    silver,
    gold,
    storage,
    quality,
    business,
    risk,
    user_streams,
    estimates,
    predictions,
)

# Register every public function defined in these modules as a plan.
PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
