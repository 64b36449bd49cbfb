"""Writers whose output must read back exactly."""

import os
import tempfile


def test_text_lines_keep_their_numbers_across_splits(spark, scratch):
    from kernelcluster.sources.tables import read_text_lines

    folder = os.path.join(scratch, "many-splits")
    os.makedirs(folder, exist_ok=True)
    for f, n in (("a.txt", 3000), ("b.txt", 7)):
        with open(os.path.join(folder, f), "w") as out:
            out.write("".join(f"{f} line {i}\n" for i in range(1, n + 1)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_text_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 3007
    for r in rows:
        name = os.path.basename(r.file_path)
        assert r.line == f"{name} line {r.line_no}"
