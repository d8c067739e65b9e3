"""Test that table overwrites and merges never expose partial writes."""

from itertools import count

import pytest
from pyspark.errors import PySparkException

from scorelake.cross_sport.runs import compact_table
from scorelake.sinks.journal import Journal
from scorelake.sinks.merge import CurrentTable
from tests.support import with_failing_task, create_df, to_sorted_tuples

TABLE = "league.scores"
SCORES_SCHEMA = "id INT, runs INT, season INT"
VERSIONS_SCHEMA = "id INT, value STRING, version INT"


@pytest.fixture
def warehouse(lake):
    return lake.warehouse


@pytest.fixture
def two_seasons(spark, warehouse):
    warehouse.replace(
        create_df(spark, SCORES_SCHEMA, (1, 5, 2023), (2, 6, 2024)), TABLE, "season"
    )
    return [(1, 5, 2023), (2, 6, 2024)]


@pytest.fixture
def current(spark, warehouse):
    table = CurrentTable(warehouse, TABLE, ["id"], ["version"])
    table.merge(
        create_df(spark, VERSIONS_SCHEMA, (1, "a", 5), (2, "b", 5), (3, "c", 5)),
        "monday",
    )
    return table


def get_partition_files(warehouse, partition):
    return {
        path for path in warehouse.read(TABLE).inputFiles() if f"/{partition}/" in path
    }


def interrupt_second_statement(clause, spark, monkeypatch):
    """Patch ``spark.sql`` to raise KeyboardInterrupt on the second statement containing ``clause``."""
    original_sql, match_counter = spark.sql, count(1)

    def run_or_interrupt(statement):
        if clause in statement and next(match_counter) == 2:
            raise KeyboardInterrupt
        return original_sql(statement)

    monkeypatch.setattr(spark, "sql", run_or_interrupt)


@pytest.mark.parametrize("partition_by", [None, "season"])
def test_failed_write_preserves_existing_table(spark, warehouse, partition_by):
    warehouse.replace(
        create_df(spark, SCORES_SCHEMA, (1, 5, 2023)), TABLE, partition_by
    )
    with pytest.raises(PySparkException, match="broke off"):
        warehouse.replace(
            with_failing_task(create_df(spark, SCORES_SCHEMA, (2, 6, 2023))),
            TABLE,
            partition_by,
        )
    assert to_sorted_tuples(warehouse.read(TABLE)) == [(1, 5, 2023)]


def test_failed_table_swap_rolls_back(spark, warehouse, two_seasons, monkeypatch):
    interrupt_second_statement("RENAME TO", spark, monkeypatch)
    with pytest.raises(KeyboardInterrupt):
        warehouse.replace(
            create_df(spark, SCORES_SCHEMA, (3, 7, 2024)), TABLE, "season"
        )
    assert to_sorted_tuples(warehouse.read(TABLE)) == two_seasons


def test_overwrite_can_read_from_target_table(spark, warehouse):
    stored_df = warehouse.store(create_df(spark, "id INT", (1,)), TABLE)
    stored_df = warehouse.store(stored_df.selectExpr("id + 1 AS id"), TABLE)
    assert to_sorted_tuples(stored_df) == [(2,)]
    assert to_sorted_tuples(
        warehouse.store(stored_df.selectExpr("id", "'x' AS note"), TABLE)
    ) == [(2, "x")]


def test_rows_failing_validation_are_not_published(spark, warehouse):
    warehouse.replace(create_df(spark, "id INT", (1,)), TABLE)
    with pytest.raises(ValueError), warehouse.replacing(
        create_df(spark, "id INT", (2,)), TABLE
    ) as staged_df:
        assert to_sorted_tuples(staged_df) == [(2,)]
        raise ValueError
    assert to_sorted_tuples(warehouse.read(TABLE)) == [(1,)]


def test_replace_partitions_does_not_rewrite_other_partitions(
    spark, warehouse, two_seasons
):
    files_2023 = get_partition_files(warehouse, "season=2023")
    for runs in (7, 8):
        df = create_df(spark, SCORES_SCHEMA, (3, runs, 2024), (4, runs, None))
        assert warehouse.replace_partitions(df, TABLE, "season").row_count == 2
    assert to_sorted_tuples(warehouse.read(TABLE)) == [
        (1, 5, 2023),
        (3, 8, 2024),
        (4, 8, None),
    ]
    assert warehouse.partitions(TABLE, "season") == {2023, 2024, None}
    assert files_2023 and get_partition_files(warehouse, "season=2023") == files_2023


def test_schema_evolution_adds_column_without_rewrite(spark, warehouse, two_seasons):
    files_2023 = get_partition_files(warehouse, "season=2023")
    df = create_df(spark, "season INT, note STRING, id INT", (2024, "new", 3))
    warehouse.replace_partitions(df, TABLE, "season")
    assert to_sorted_tuples(warehouse.read(TABLE), "id", "runs", "note") == [
        (1, 5, None),
        (3, None, "new"),
    ]
    assert get_partition_files(warehouse, "season=2023") == files_2023


def test_type_widening_preserves_all_values(spark, warehouse, two_seasons):
    df = create_df(spark, "id INT, runs STRING, season INT", (3, "rained out", 2024))
    warehouse.replace_partitions(df, TABLE, "season")
    assert to_sorted_tuples(warehouse.read(TABLE)) == [
        (1, "5", 2023),
        (3, "rained out", 2024),
    ]


def test_empty_input_is_skipped(spark, warehouse, two_seasons):
    assert warehouse.replace_partitions(
        create_df(spark, SCORES_SCHEMA), TABLE, "season"
    ).skipped
    assert warehouse.replace(
        create_df(spark, SCORES_SCHEMA), TABLE, "season", skip_empty=True
    ).skipped
    assert to_sorted_tuples(warehouse.read(TABLE)) == two_seasons


def test_unused_files_lists_replaced_partition_files(spark, warehouse, two_seasons):
    assert warehouse.unused_files(TABLE) == []
    replaced_files = get_partition_files(warehouse, "season=2024")
    warehouse.replace_partitions(
        create_df(spark, SCORES_SCHEMA, (3, 7, 2024)), TABLE, "season"
    )
    assert set(warehouse.unused_files(TABLE)) == replaced_files


def test_temporary_namespace_is_dropped_with_its_tables(spark, warehouse):
    with warehouse.throwaway_namespace() as namespace:
        warehouse.replace(spark.range(1), f"{namespace}.trial")
    assert not spark.catalog.databaseExists(warehouse.namespace_name(namespace))


def test_journal_appends_without_deduplicating(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "log"), "entry INT")
    assert to_sorted_tuples(journal.read()) == []
    journal.add([(1,), (2,)])
    journal.add([(1,)])
    assert to_sorted_tuples(journal.read()) == [(1,), (1,), (2,)]


@pytest.mark.parametrize("listed_ids", [0, 100])
def test_merge_upserts_only_newer_versions(spark, current, monkeypatch, listed_ids):
    monkeypatch.setattr("scorelake.sinks.merge.MAX_LISTED_IDS", listed_ids)
    updates = [(1, "x", 6), (1, None, 7), (1, None, 7)]
    stale_row = (2, "old", 4)
    duplicate_row = (3, "c", 5)
    new_row = (4, "d", 1)
    incoming_df = create_df(
        spark, VERSIONS_SCHEMA, *updates, stale_row, duplicate_row, new_row
    )

    assert current.merge(incoming_df, "tuesday").row_count == 2
    assert current.merge(incoming_df, "wednesday").skipped
    assert to_sorted_tuples(
        current.read_with_action("tuesday"), "id", "value", "action"
    ) == [
        (1, None, "updated"),
        (2, "b", "unchanged"),
        (3, "c", "unchanged"),
        (4, "d", "inserted"),
    ]


def test_merge_writes_only_changed_rows_and_compaction_drops_old_versions(
    spark, lake, current
):
    def get_data_files():
        return set(current.read().inputFiles())

    current.merge(
        create_df(spark, VERSIONS_SCHEMA, *((n, "old", 5) for n in range(5000))),
        "tuesday",
    )
    files_before = get_data_files()
    current.merge(
        create_df(spark, VERSIONS_SCHEMA, (1, "new", 6), (4000, "new", 6)), "wednesday"
    )
    assert (
        files_before < get_data_files()
        and spark.read.parquet(*get_data_files() - files_before).count() == 2
    )

    rows_before = to_sorted_tuples(current.read())
    compact_table(spark, lake.landing.folder, table=TABLE, settings=lake.settings)
    assert (
        to_sorted_tuples(current.read()) == rows_before
        and spark.read.parquet(*get_data_files()).count() == 5000
    )
    current.merge(create_df(spark, VERSIONS_SCHEMA, (1, "newer", 7)), "thursday")
    assert to_sorted_tuples(current.read().filter("id = 1"), "value") == [("newer",)]


def test_interrupted_merge_preserves_existing_values(spark, current, monkeypatch):
    interrupt_second_statement("ADD PARTITION", spark, monkeypatch)
    current.merge(create_df(spark, VERSIONS_SCHEMA, (2, "new", 6)), "monday")
    incoming_df = create_df(spark, VERSIONS_SCHEMA, (1, "new", 6), (3, "new", 6))
    with pytest.raises(KeyboardInterrupt):
        current.merge(incoming_df, "tuesday")
    assert to_sorted_tuples(current.read(), "id", "value") == [
        (1, "a"),
        (2, "new"),
        (3, "c"),
    ]
    assert current.merge(incoming_df, "tuesday").row_count == 2
    assert to_sorted_tuples(current.read(), "id", "value") == [
        (1, "new"),
        (2, "new"),
        (3, "new"),
    ]


def test_merge_refetch_matches_merge_on_edge_cases(spark, warehouse):
    schema = "id INT, part INT, value STRING, version INT"
    initial_rows = [
        (1, 1, "a", 5),
        (1, 1, "b", 4),
        (1, 2, "c", 9),
        (2, 1, "d", None),
        (None, 1, "e", 5),
    ]
    refetched_rows = [
        (1, 1, "f", 6),
        (1, 1, "g", 7),
        (1, 2, "outdated", 8),
        (1, 3, "lost", 1),
    ]
    edge_cases = [
        (1, 4, "h", None),
        (1, None, "i", 2),
        (2, 1, "j", 3),
        (3, 1, "k", None),
    ]
    baseline_table, refetch_table = (
        CurrentTable(warehouse, f"{TABLE}_{suffix}", ["id", "part"], ["version"])
        for suffix in "ab"
    )
    for run_id, rows in enumerate(
        [
            initial_rows,
            (initial_rows + refetched_rows + edge_cases) * 2,
            refetched_rows,
            [],
        ]
    ):
        incoming_df = create_df(spark, schema, *rows)
        assert refetch_table.merge_refetch(
            incoming_df, str(run_id)
        ) == baseline_table.merge(incoming_df, str(run_id))
        assert to_sorted_tuples(refetch_table.read()) == to_sorted_tuples(
            baseline_table.read()
        )
    assert to_sorted_tuples(refetch_table.read_with_action("1"), "value", "action") == [
        ("c", "unchanged"),
        ("e", "inserted"),
        ("g", "updated"),
        ("h", "inserted"),
        ("i", "inserted"),
        ("j", "updated"),
        ("k", "inserted"),
        ("lost", "inserted"),
    ]
