"""Prevent name collisions between columns added by the library and user columns."""

from __future__ import annotations

from collections.abc import Iterable


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``name`` until it is not in ``existing_names``, ignoring case."""
    existing_names = {existing.lower() for existing in existing_names}
    while name.lower() in existing_names:
        name += "_"
    return name


def check_name_collisions(names: Iterable[str], existing_names: Iterable[str]) -> None:
    """Raise if any output column in ``names`` would overwrite or duplicate an existing column."""
    existing_names = list(existing_names)
    if collisions := [
        name for name in names if make_unique_name(name, existing_names) != name
    ]:
        raise ValueError(
            f"the rows already have a column named {', '.join(collisions)}"
        )
