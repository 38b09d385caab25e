"""Escaped literals for the few SQL statements that cannot be parameterized."""


def sql_literal(value: str | int) -> str:
    if isinstance(value, int):
        return str(value)
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
