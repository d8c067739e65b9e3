"""SQL expressions that clean and strictly parse string and numeric values from feeds."""


def matches_fully(text: str, pattern: str) -> str:
    """Check that the entire string matches ``pattern``, without allowing a trailing newline."""
    return rf"{text} RLIKE r'^(?:{pattern})\z'"


def trimmed(text: str) -> str:
    """Trim leading and trailing spaces; null if the result is empty."""
    return f"nullif(trim({text}), '')"


def upper_code(text: str) -> str:
    """Trim a code and convert it to uppercase."""
    return f"upper({trimmed(text)})"


def normalize_lowercase_code(text: str) -> str:
    """Trim a code and convert it to lowercase."""
    return f"lower({trimmed(text)})"


def cast_if_matches(text: str, pattern: str, sql_type: str) -> str:
    """Cast a string to ``sql_type``; null if it does not match ``pattern`` or the cast fails."""
    return f"CASE WHEN {matches_fully(text, pattern)} THEN try_cast({text} AS {sql_type}) END"


def valid_date(text: str) -> str:
    """Parse a valid date from 1900 onward in strict ``yyyy-MM-dd`` format."""
    return cast_if_matches(text, "(?:19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}", "DATE")


def integer(text: str, sql_type: str = "INT") -> str:
    """Parse an integer consisting of an optional minus sign followed by digits."""
    return cast_if_matches(text, "-?[0-9]+", sql_type)


def decimal(text: str) -> str:
    """Parse a plain decimal like ``3.20`` or ``.280``; null for markers like ``NaN`` or ``--``."""
    return cast_if_matches(text, r"-?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)", "DOUBLE")


def clock_seconds(text: str) -> str:
    """Convert a playing time in ``m`` or ``m:ss`` format to seconds."""
    minutes = f"int(substring_index({text}, ':', 1))"
    seconds = f"if(contains({text}, ':'), int(right({text}, 2)), 0)"
    return (
        f"CASE WHEN {matches_fully(text, '[0-9]{1,3}(?::[0-5][0-9])?')} "
        f"THEN 60 * {minutes} + {seconds} END"
    )


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return f"CASE WHEN abs({number}) < double('Infinity') THEN {number} END"
