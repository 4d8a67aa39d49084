"""Access to the DuckDB statements that state what queries return.

Each statement lives in a ``.sql`` file named after its query, beside the
operators, and reads views named ``business``, ``review``, ``users`` and
``feed_lines``, some ``review_votes``.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("ratingscope.operators.sql",)


def statements() -> dict[str, str]:
    """Query name -> SQL text for every shipped statement."""
    found: dict[str, str] = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[:-4]] = entry.read_text()
    return found


def statement(name: str) -> str:
    return statements()[name]
