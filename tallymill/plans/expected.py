"""DuckDB SQL expression builders shared by the ``expected`` modules of several domains."""


def rounded_divide_sql(numerator: str, denominator: str) -> str:
    """Build SQL to divide integers, rounding half away from zero to two decimals. Division by zero yields null.

    Uses integer arithmetic because DuckDB divides decimals as doubles, which can round exact ties incorrectly.
    """
    num = f"({numerator})::HUGEINT"
    denom = f"nullif(({denominator})::HUGEINT, 0)"
    hundredths = f"sign({num} * {denom}) * ((200 * abs({num}) + abs({denom})) // (2 * abs({denom})))"
    return f"(({hundredths})::DECIMAL(30, 0) * 0.01)::DECIMAL(20, 2)"


def safe_divide_sql(numerator: str, denominator: str) -> str:
    """Build SQL to divide without rounding. Division by zero yields null."""
    return f"({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE"


def trimmed(expr: str) -> str:
    """Build SQL to trim ASCII spaces only. DuckDB's default ``trim`` also strips other space characters."""
    return f"trim({expr}, ' ')"


def folded(expr: str) -> str:
    """Build SQL to lowercase a string and strip its accents."""
    return f"lower(strip_accents({expr}))"


def entries(expr: str) -> str:
    """Build SQL to split a comma-separated string into trimmed items, including empty ones."""
    return f"[{trimmed('part')} FOR part IN string_split(nullif({expr}, ''), ',')]"


def split_distinct_sql(expr: str) -> str:
    """Build SQL to split a comma-separated string into distinct, non-empty items."""
    return f"list_distinct([item FOR item IN {entries(expr)} IF item <> ''])"


def parse_date_sql(expr: str, pattern: str, date_format: str) -> str:
    """Build SQL to parse a trimmed string as a date, or null if it is invalid or does not match ``pattern``."""
    parsed = f"try_strptime({trimmed(expr)}, '{date_format}')::DATE"
    return f"CASE WHEN regexp_full_match({trimmed(expr)}, '{pattern}') AND year({parsed}) > 0 THEN {parsed} END"
