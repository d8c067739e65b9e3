"""Helpers for safely embedding identifiers and literals in SQL strings."""

import re
from datetime import datetime


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def validate_identifier(name: str) -> str:
    """Validate that ``name`` is safe to use in table names and paths, and return it unchanged."""
    if not re.fullmatch(r"[A-Za-z0-9_]+", name):
        raise ValueError(f"{name!r} may hold only letters, digits and underscores.")
    return name


def literal(value: str | int | None) -> str:
    """Format a string, integer or ``None`` as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return str(value)
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def utc_timestamp(iso_time: str) -> str:
    """Format a timestamp literal, treating naive times as UTC regardless of session time zone."""
    timestamp = datetime.fromisoformat(iso_time)
    return f"TIMESTAMP '{timestamp.isoformat()}{'' if timestamp.tzinfo else 'Z'}'"
