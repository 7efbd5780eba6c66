"""Strict parsing of raw text into typed values."""

_INTEGER_PATTERN = r"[+-]?\d+"

# Accepted format for each type. A plain cast would also accept '1.5f', 'NaN' or a date without a time.
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d",
}


def matches_type_pattern(text: str, data_type: str) -> str:
    """Check whether the entire string matches the accepted format for the type."""
    return rf"({text} RLIKE r'\A{_TYPE_PATTERNS[data_type]}\z')"


def parse_cell(text: str, data_type: str) -> str:
    """Cast a trimmed cell to the given type, returning null if it is empty, malformed, invalid or out of range."""
    if data_type == "string":
        return f"nullif({text}, '')"
    value = f"try_cast({text} AS {data_type})"
    is_valid = matches_type_pattern(text, data_type)
    if data_type == "double":
        is_valid += f" AND abs({value}) < double('inf')"
    return f"if({is_valid}, {value}, NULL)"


def csv_cells(line: str) -> str:
    """Split a CSV line into unquoted cells. Unlike `from_csv`, this does not need the column count in advance."""
    raw_cells = (
        f"""regexp_extract_all({line} || ',', r'( *"(?:[^"]++|"")*+" *|[^,]*+),')"""
    )
    unescaped_cell = (
        """replace(substr(trim(_cell), 2, length(trim(_cell)) - 2), '""', '"')"""
    )
    unquoted_cells = f"""transform({raw_cells}, _cell -> if(trim(_cell) LIKE '"%"', {unescaped_cell}, _cell))"""
    return f"""if(contains({line}, '"'), {unquoted_cells}, split({line}, ','))"""
