"""Report and export plans composed from the operators.

Each function takes DataFrames and returns a DataFrame; ``opsdeck.jobs`` binds
them to the tables under a root folder.  Where SQL can state the result, a
``.sql`` file of the same name sits in this folder as an independent
definition the tests compare against.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL definition ``{name}.sql`` kept beside the plans."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
