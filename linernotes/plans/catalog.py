"""Registry of plans by name, used by the CLI."""

import inspect

from linernotes.plans import (
    activity,
    encoded,
    learned,
    storage,
    streams,
    study,
    text,
    vectors,
)

PLANS = {
    name: function
    for module in (study, storage, activity, text, vectors, encoded, learned, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def accepts_parameter(plan_name: str, parameter: str) -> bool:
    """Return whether the plan's signature includes ``parameter``."""
    return parameter in inspect.signature(PLANS[plan_name]).parameters
