"""Report plans: each function builds one lazy DataFrame from the inputs.

Some reports also carry a reference statement in standard SQL
(``<report>.sql`` beside these modules) that states the same result
independently over the raw tables; :func:`reference_sql` returns it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text stored beside the plans for report ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
