"""High-cardinality metric columns are written without Parquet dictionary encoding."""

import pyarrow.parquet as pq

from paceline.store.tables import TableSet


def test_dictionary_encoding_is_disabled_only_for_curve_columns(spark, tmp_path):
    daily_df = spark.range(500).selectExpr(
        "'a' AS athlete_id", "1D AS ctl", "1D AS load", "0 AS month"
    )
    tables = TableSet(spark, str(tmp_path))
    tables.change(lambda txn: txn.append("daily", daily_df, "month"))

    (parquet_file,) = tmp_path.rglob("*.parquet")
    columns = pq.read_metadata(parquet_file).row_group(0).to_dict()["columns"]
    has_dictionary = {
        column["path_in_schema"]: column["has_dictionary_page"] for column in columns
    }
    assert has_dictionary == {"athlete_id": True, "ctl": False, "load": True}
    assert tables.snapshot().read("daily").collect() == daily_df.collect()
