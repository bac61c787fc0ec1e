"""Lenient type coercion: unparseable values become null instead of failing the job."""

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")

# Stricter than Spark's built-in casts, which also accept hexadecimal, type suffixes and literals such as "Infinity".
_DECIMAL_PATTERN = r"r'^ *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z'"
_INTEGER_PATTERN = r"r'^ *+[+-]?[0-9]++(\.0*+)? *+\z'"
_ZERO_PATTERN = r"r'^ *+[+-]?(0++\.?0*+|\.0++)([eE][+-]?[0-9]++)? *+\z'"
_ISO_DATE_PATTERN = r"r'^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z'"


def coerce_sql(value: str, source_type: str, target_type: str) -> str:
    """Return SQL that casts ``value`` from ``source_type`` to ``target_type``."""
    if target_type == "float":
        return to_finite_float_sql(value, source_type)
    if source_type == target_type:
        return value
    if target_type in INTEGER_TYPES:
        return to_integer_sql(value, source_type, target_type)
    if target_type == "date":
        return parse_iso_date_sql(f"substring(CAST({value} AS string), 1, 10)")
    return f"try_cast({value} AS {target_type})"


def parse_iso_date_sql(text: str) -> str:
    """Return SQL that parses a strict ``yyyy-MM-dd`` date, yielding null for any other input."""
    return (
        f"CASE WHEN {text} RLIKE {_ISO_DATE_PATTERN} THEN try_cast({text} AS date) END"
    )


def to_integer_sql(value: str, source_type: str, target_type: str) -> str:
    """Return SQL that casts to an integer, or null if fractional or out of range: '5.0' is 5, '5.5' is null."""
    if source_type in INTEGER_TYPES:
        return f"try_cast({value} AS {target_type})"
    if _is_numeric_type(source_type):
        return f"CASE WHEN {value} % 1 = 0 THEN try_cast({value} AS {target_type}) END"
    text = f"CAST({value} AS string)"
    # A double cannot represent every 64-bit id, so inspect the digits instead: the value is an integer if the
    # exponent shifts the decimal point past the last non-zero digit.
    mantissa = f"substring_index(lower({text}), 'e', 1)"
    last_nonzero_pos = f"length(trim(TRAILING '0 ' FROM replace({mantissa}, '.', '')))"
    decimal_point_pos = f"length(substring_index({mantissa}, '.', 1))"
    exponent = (
        f"coalesce(try_cast(substring({text}, length({mantissa}) + 2) AS double), 0)"
    )
    return (
        f"CASE WHEN {text} RLIKE {_INTEGER_PATTERN} THEN try_cast(substring_index({text}, '.', 1) AS {target_type}) "
        f"WHEN {text} RLIKE {_ZERO_PATTERN} THEN {target_type}(0) "
        f"WHEN {text} RLIKE {_DECIMAL_PATTERN} AND {last_nonzero_pos} - {decimal_point_pos} <= {exponent} "
        f"THEN try_cast(try_cast({text} AS decimal(19, 0)) AS {target_type}) END"
    )


def to_finite_float_sql(value: str, source_type: str) -> str:
    """Return SQL that casts to the nearest 32-bit float, or null for NaN, infinities and non-decimal strings."""
    float_expr = f"float({value})"
    if not _is_numeric_type(source_type):
        float_expr = f"IF(string({value}) RLIKE {_DECIMAL_PATTERN}, float(string({value})), NULL)"
    # Infinity times zero is NaN. Spark generates less code for this than for a comparison, which
    # keeps a projection of all measures under the JVM's method size limit for compilation.
    return f"nanvl({float_expr} + 0F * {float_expr}, NULL)"


def _is_numeric_type(sql_type: str) -> bool:
    return sql_type in (*INTEGER_TYPES, "float", "double") or sql_type.startswith(
        "decimal"
    )
