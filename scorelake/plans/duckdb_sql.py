"""DuckDB SQL for the ingest, load and transform reports shared by all sports."""

from scorelake.sources.duckdb_sql import union


def ingest_report_sql(
    tables: dict[str, tuple[str, str, str]], null_count_col: str
) -> str:
    """Return ingest report SQL. ``tables`` maps names to (relation, ID column, null-check column)."""
    return union(
        [
            f"""SELECT '{name}' AS table_name, season, count(*) AS row_count,
                       count(DISTINCT {id_col}) AS distinct_ids,
                       count(*) - count({null_check_col}) AS {null_count_col}, count(*) AS lineage_rows
                FROM {relation} GROUP BY season"""
            for name, (relation, id_col, null_check_col) in tables.items()
        ]
    )


def load_report_sql(tables: dict[str, tuple[str, ...]]) -> str:
    """Return load report SQL. ``tables`` maps names to (relation, ID column)."""
    return union(
        [
            f"""SELECT '{name}' AS table_name, season, count(*) AS bronze_rows,
                       count(*) AS serving_rows, count(*) AS lineage_rows,
                       count(DISTINCT {id_col}) AS distinct_ids
                FROM {relation} GROUP BY season"""
            for name, (relation, id_col, *_) in tables.items()
        ]
    )


def transform_report_sql(models: list[tuple[str, str, str, str | None]]) -> str:
    """Return transform report SQL. Each model is (layer, name, query, control total column)."""
    return union(
        [f"""SELECT '{name}' AS model, '{layer}' AS layer, count(*) AS row_count,
                       {f'coalesce(sum({total_col}), 0)' if total_col else 'NULL'}::BIGINT AS total,
                       0::BIGINT AS failed_tests
                FROM ({model_sql})""" for layer, name, model_sql, total_col in models]
    )
