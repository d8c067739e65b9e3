"""SQL expressions that parse CSV and JSON response bodies from web sources."""

# Maps each SQL type to a predicate on schema_of_variant that matches the JSON types it accepts.
_JSON_TYPE_PREDICATES = {
    "STRING": "= 'STRING'",
    "INT": "= 'BIGINT'",
    "BIGINT": "= 'BIGINT'",
    "DOUBLE": "RLIKE '^(BIGINT|DECIMAL|DOUBLE)'",
}
# Options for from_json: accept only standard JSON, with no size limits.
_STREAMING_PARSER_OPTIONS = """
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxStringLen', '2147483647', 'maxNumLen', '2147483647', 'maxNestingDepth', '2147483647'"""


def csv_header(body: str) -> str:
    """Extract the column names from a CSV body, stripping any leading byte-order mark."""
    first_line = rf"substring_index({body}, '\n', 1)"
    return _csv_fields(rf"regexp_replace({first_line}, r'^\x{{FEFF}}|\r\z', '')")


def csv_lines(body: str) -> str:
    """Parse each non-empty line after the header of a CSV body into an array of fields."""
    lines = (
        rf"filter(split({body}, r'\r?\n'), (line, number) -> number > 0 AND line != '')"
    )
    return f"transform({lines}, line -> {_csv_fields('line')})"


def _csv_fields(line: str) -> str:
    """Split a CSV line into fields. ``from_csv`` is unsuitable as the schema varies by response."""
    fields = rf"""regexp_extract_all(',' || {line}, r',((?:"[^"]*+"?)*+[^,]*+)', 1)"""
    unquoted = r"""replace(regexp_replace(field, r'^"|"\z', ''), '""', '"')"""
    return f"""transform({fields}, field -> if(startswith(field, '"'), {unquoted}, field))"""


def json_object(body: str, fields: str) -> str:
    """Parse a body into a struct of ``fields``; null unless it is one complete JSON object.

    A field that does not match the schema becomes null without affecting the other fields. Spark's
    variant parser ignores trailing content after the first value, so the body is wrapped in an
    array with a sentinel that must be parsed back as the second element.

    That parser also rejects valid JSON that is very large or has duplicate keys. Such bodies fall
    back to the streaming parser, which raises an error on a schema mismatch.
    """
    wrapped = f"""'[' || {body} || ',{{"end_of_body":true}}]'"""
    schema = f"ARRAY<STRUCT<{' '.join(fields.split())}, end_of_body BOOLEAN>>"
    sentinel_parse = f"from_json({wrapped}, 'ARRAY<STRUCT<end_of_body BOOLEAN>>', map({_STREAMING_PARSER_OPTIONS}))"
    fallback_parse = f"from_json({wrapped}, '{schema}', map({_STREAMING_PARSER_OPTIONS}, 'mode', 'FAILFAST'))"
    pair = f"""coalesce(try_cast(try_parse_json({wrapped}) AS {schema}),
                        if(get({sentinel_parse}, 1).end_of_body, {fallback_parse}, NULL))"""
    return f"transform(array({pair}), pair -> if(get(pair, 1).end_of_body, pair[0], NULL))[0]"


def json_value(variant: str, sql_type: str) -> str:
    """Cast a JSON scalar to ``sql_type``; null on a type mismatch, such as ``"7"`` for a number."""
    return (
        f"CASE WHEN schema_of_variant({variant}) {_JSON_TYPE_PREDICATES[sql_type]} "
        f"THEN try_cast({variant} AS {sql_type}) END"
    )


def value_by_name(name: str, names: str, values: str) -> str:
    """Return the element of ``values`` at the index of the literal ``name`` in ``names``."""
    return f"get({values}, int(array_position({names}, {name})) - 1)"
