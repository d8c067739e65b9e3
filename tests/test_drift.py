"""Finding the files whose types have drifted takes a few jobs, not one for each file."""

import os
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import to_sorted_tuples


def test_one_drift_is_found_in_few_steps_although_file_names_interleave(lake, tmp_path):
    folder = tmp_path / "mlb_statcast.parquet" / "first delivery"
    folder.mkdir(parents=True)
    for number in range(16):
        drifted = number % 2
        file = folder / f"part{number:02}.parquet"
        pq.write_table(
            pa.table({"game_pk": [number], "balls": ["3" if drifted else 3]}), file
        )
        os.utime(file, (0, 1000 * (1 + drifted)))

    landing = lake.landing
    with patch.object(
        landing, "_merged_schema", wraps=landing._merged_schema
    ) as merges:
        pitches = landing.read_all_columns("mlb_statcast")
    assert merges.call_count == 3
    assert to_sorted_tuples(pitches, "game_pk", "balls") == [
        (number, "3") for number in range(16)
    ]
