"""Quoting helpers for the few statements that require raw SQL, such as view definitions."""


def quote_name(name: str) -> str:
    """Quote a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Quote a SQL string literal, escaping backslashes and single quotes."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
