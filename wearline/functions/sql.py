"""Safe quoting of identifiers and literals in SQL strings."""

import math
import re
from collections.abc import Iterable
from datetime import datetime

Constant = bool | int | float | str | datetime | None

_SAFE_LITERAL_PATTERN = re.compile(r"[\w .,:+-]*")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Constant) -> str:
    """Format a value as a lossless SQL literal. Strings with special characters are hex-encoded to avoid escaping."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return f"({value})"
        case float():
            return (
                f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
            )
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
        case str():
            return (
                f"'{value}'"
                if _SAFE_LITERAL_PATTERN.fullmatch(value)
                else f"string(X'{value.encode().hex()}')"
            )
    raise TypeError(f"No SQL constant for {type(value).__name__}")


def array(exprs: Iterable[str]) -> str:
    """Build a SQL array from expressions."""
    return f"array({', '.join(exprs)})"


def literal_array(values: Iterable[Constant]) -> str:
    """Build a SQL array of literals."""
    return array(map(literal, values))
