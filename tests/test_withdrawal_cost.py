"""Withdrawing a file reruns deduplication only for the rows it contributed to."""

import hashlib
from unittest.mock import patch

from paceline.operators.repeats import merge_repeats
from paceline.store import layout
from paceline.store.training_store import ProcessingLevel, TrainingStore
from tests.support import (
    to_export_csv,
    collect_column,
    make_daily_workouts,
    create_export_files_df,
)


def test_withdraw_does_not_reprocess_rows_at_unaffected_timestamps(spark, tmp_path):
    rows = make_daily_workouts("a", [50.0] * 20)
    faulty_csv = to_export_csv(
        [rows[0] | {"ftp": 300.0}, rows[1], *make_daily_workouts("b", [10.0])]
    )
    store = TrainingStore(spark, str(tmp_path), depth=ProcessingLevel.RAW)
    store.add_files(
        create_export_files_df(
            spark, [faulty_csv, to_export_csv(rows), to_export_csv(rows[1:3])]
        )
    )
    merge_input_counts = []

    def count_and_merge(submissions_df):
        merge_input_counts.append(submissions_df.count())
        return merge_repeats(submissions_df)

    fingerprint = hashlib.sha256(faulty_csv.encode()).hexdigest()
    with patch("paceline.store.raw.merge_repeats", count_and_merge):
        store.withdraw(spark.sql(f"SELECT '{fingerprint}' AS fingerprint"))
    assert merge_input_counts == [3]
    assert collect_column(store.raw_rows(), "submissions", "start_time") == [
        1,
        2,
        2,
        *[1] * 17,
    ]
    assert collect_column(store.raw_rows(), "ftp") == [None] * 20
    assert store.read(layout.REPEATS).count() == 4
