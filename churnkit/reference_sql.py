"""Reference SQL, written from the plain definitions of each job, for DuckDB.

Each statement sits as a ``.sql`` file beside the code of the job it
describes and reads the input tables as views under their table names. The
tests run it over the same Parquet files and compare the results with the
Spark jobs. The statements say *what* a job returns, without the Spark plan's
rewrites (pre-aggregation, semi joins, masking of NULL receipts), so they
check those rewrites too. Time-dependent values use the default cut-off,
2017-01-01.
"""

from __future__ import annotations

from importlib import resources

import importlib

PACKAGES = ("churnkit.operators", "churnkit.plans", "churnkit.sources")
# Modules that keep reference statements as a REFERENCE_SQL constant.
MODULES = (
    "churnkit.plans.features",
    "churnkit.plans.quality",
    "churnkit.plans.feeds",
    "churnkit.plans.training",
    "churnkit.plans.reports",
)


def files() -> dict[str, str]:
    """The ``.sql`` files of the library, by file name without the suffix."""
    out: dict[str, str] = {}
    for package in PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text()
    return out


def load(name: str) -> str:
    return files()[name]


def statements() -> dict[str, str]:
    """Every reference statement of the library, by the name of the job it describes."""
    out = files()
    for module in MODULES:
        out.update(getattr(importlib.import_module(module), "REFERENCE_SQL", {}))
    return out
