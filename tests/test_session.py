"""Intermediate tables go to the work folder and leave it when they are no longer needed."""

import os

from claimlens.__main__ import main
from claimlens.session import dropping_intermediate_tables, materialize, new_work_dir, work_root
from tests.hand_tables import write_hand_tables


def test_tables_of_a_block_are_removed_and_others_stay(spark):
    before = materialize(spark.range(3), "kept")
    with dropping_intermediate_tables(spark) as folder:
        inside = materialize(spark.range(5), "dropped")
        assert inside.count() == 5
        assert os.listdir(folder)
    assert not os.path.exists(folder)
    assert before.count() == 3
    assert not new_work_dir(spark, "later").startswith(folder)


def test_command_line_leaves_only_the_result(spark, tmp_path):
    source, out = write_hand_tables(spark, str(tmp_path / "tables")), str(tmp_path / "out")
    folder = f"{work_root(spark)}/claimlens"
    before = set(os.listdir(folder)) if os.path.exists(folder) else set()
    main(["run", "stratified_folds", "--source", source, "--out", out])
    assert spark.read.parquet(out).columns
    assert set(os.listdir(folder)) == before
