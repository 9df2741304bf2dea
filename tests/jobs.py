"""Find a job function by its name across the plan modules."""

import importlib

MODULES = ["availability", "agenda", "contacts", "reports", "intake", "outbox", "quality", "streams", "planning"]


def job(name: str):
    for m in MODULES:
        try:
            mod = importlib.import_module(f"slotwise.plans.{m}")
        except ModuleNotFoundError:
            continue
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
