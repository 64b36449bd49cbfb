import re
from datetime import datetime

from kernelcluster.plans.vector_store import duplicate_vector_groups

VECTORS = "vec_id long, collection_id long, label double, indices array<int>, `values` array<double>, source string, observed_at timestamp, ingested_at timestamp"


def _groups(spark, folder, rows):
    """``rows``: vec_id, collection_id, label, indices, values and the day of the delivery."""
    days = [(*r[:5], "s", None, r[5] and datetime(2026, 1, r[5])) for r in rows]
    spark.createDataFrame(days, VECTORS).write.parquet(f"{folder}/vectors.parquet")
    spark.createDataFrame([(1, 4), (2, 4), (3, None)], "collection_id long, num_features int").write.parquet(
        f"{folder}/collections.parquet")
    return duplicate_vector_groups(spark, str(folder))


def test_groups_have_equal_arrays(spark, tmp_path):
    groups = _groups(spark, tmp_path, [
        (1, 1, 1.0, [1, 3], [0.0, 2.0], 1), (2, 1, 2.0, [1, 3], [-0.0, 2.0], 1), (3, 1, None, [1, 3], [0.0, 2.0], 1),
        (4, 2, 1.0, [1, 3], [0.0, 2.0], 1),  # another collection
        (5, 1, 1.0, [3], [2.0], 1), (6, 1, 1.0, [1, 2], [0.0, 2.0], 1), (7, 1, 1.0, [1, 3], [2.0, 0.0], 1),  # close, not equal
        (8, 2, None, [], [], 1), (9, 2, None, [], [], 1),  # zero vectors
        (10, 2, 1.0, [2], [5.0], 1), (11, 2, 1.0, [2], [5.0], 1), (11, 2, 1.0, [2], [6.0], 2),  # corrected later
        (12, 2, 1.0, [4], [1.0], 1), (12, 2, 1.0, [4], [1.0], 1),  # one vector delivered twice
        (13, 1, 1.0, None, None, 1), (14, 1, 1.0, None, None, 1), (15, 1, 1.0, [1], [None], 1), (16, 1, 1.0, [1], [None], 1),
        (17, 3, 1.0, [1], [1.0], 1), (18, 3, 1.0, [1], [1.0], 1), (19, None, 1.0, [1], [1.0], 1), (20, None, 1.0, [1], [1.0], 1),
        (21, 1, 1.0, [2], [9.0], None), (22, 1, 1.0, [2], [9.0], None),
    ])
    assert sorted(map(tuple, groups.collect())) == [(1, 1, 3, 2), (2, 8, 2, 0)]


def test_only_the_snapshot_shuffles_arrays(spark, tmp_path):
    plan = _groups(spark, tmp_path, [(1, 1, 1.0, [1], [1.0], 1)])._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert len(keys) == 3 and not any("values" in k or "indices" in k for k in keys)
