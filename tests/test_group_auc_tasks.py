"""Task sizes for per-category AUC stay bounded as the number of scores grows."""

from foldwise import frames
from foldwise.operators import auc
from foldwise.operators.monitoring import auc_by_group
from foldwise.operators.ordering import SLICE
from tests.support import assert_rows


def test_slice_sizes_account_for_row_fan_out_per_column(spark, monkeypatch):
    original_one_task_per_slice = auc.one_task_per_slice
    slice_sizes = []

    def record_slice_sizes(sliced_df, *args):
        slice_sizes.extend(
            size for _, size in sliced_df.groupBy(SLICE).count().collect()
        )
        return original_one_task_per_slice(sliced_df, *args)

    ids = spark.range(12_000).toDF("record_id")
    records = ids.selectExpr("*", "record_id % 3 AS a", "nullif(record_id % 5, 0) AS b")
    scores = ids.selectExpr(
        "*", "'r' AS run_id", "record_id % 2 AS label", "hash(*) / 9 AS score"
    )
    expected = auc_by_group(scores, records, ["a", "b"]).collect()
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 1_000)
    monkeypatch.setattr(auc, "one_task_per_slice", record_slice_sizes)
    assert_rows(auc_by_group(scores, records, ["a", "b"]), expected)
    assert sum(slice_sizes) == 12_000 and max(slice_sizes) < 1_000
