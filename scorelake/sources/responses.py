"""SQL builders that flatten landed API responses into one row per record.

Parsing a page costs far more than shuffling it, and an endpoint's pages tend to be concentrated
in a few files. Pages are therefore rebalanced across tasks, and then each is parsed once.

Every record keeps the requested season and the ``RECORD_ORDER`` columns, which determine the
latest version during deduplication.
"""

from collections.abc import Mapping

from scorelake.functions.bodies import csv_header, csv_lines, json_object, value_by_name
from scorelake.functions.quoting import literal

RECORD_ORDER = ("fetched_at", "response_id", "place")
RECORD_LINEAGE_COLUMNS = ", ".join(("season", *RECORD_ORDER))


def csv_records(responses: str, endpoint: str, columns: Mapping[str, str]) -> str:
    """Build a subquery of the CSV rows whose field count matches their page's header.

    ``columns`` maps output names to header names. Values are strings, or null if the column is
    missing from the page.
    """
    select_list = ", ".join(
        f"{value_by_name(literal(header), 'header', 'fields')} AS {column}"
        for column, header in columns.items()
    )
    return f"""(
        SELECT {select_list}, {RECORD_LINEAGE_COLUMNS}
        FROM {_pages_subquery(responses, endpoint, f'{csv_header("body")} AS header, body')}
        LATERAL VIEW posexplode({csv_lines('body')}) AS place, fields
        WHERE size(fields) = size(header))"""


def json_records(
    responses: str, endpoint: str, schema: str, records_expr: str, shared: str = "NULL"
) -> str:
    """Build a subquery with one ``record`` per array element of each well-formed JSON page.

    ``schema`` declares the fields of ``page``, with scalars as VARIANT to preserve their JSON
    type. ``records_expr`` selects the array to explode, and ``shared`` selects a page-level value
    to attach to every record.
    """
    pages = _pages_subquery(
        responses, endpoint, f"{json_object('body', schema)} AS page"
    )
    # With an inner explode, Spark would add an empty-array filter that parses the page again.
    return f"""(
        SELECT record, shared, {RECORD_LINEAGE_COLUMNS}
        FROM (SELECT *, {records_expr} AS records, {shared} AS shared FROM {pages})
        LATERAL VIEW OUTER posexplode(records) AS place, record
        WHERE place IS NOT NULL)"""


def _pages_subquery(responses: str, endpoint: str, select_list: str) -> str:
    return f"""(
        SELECT response_id, season, fetched_at, {select_list}
        FROM (SELECT /*+ REBALANCE */ * FROM {responses}
              WHERE endpoint = {literal(endpoint)} AND http_status = 200))"""
