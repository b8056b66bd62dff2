"""Loads that keep every field, and the lag of landed objects."""

import os
from sluice.plans.pipeline import read_landing


def test_folder_reader_keeps_all_columns(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "a.csv"), "w") as out:
        out.write("name,height,weight,car_model\nann,1,2,T\n")
    for profile in ("ordered", "unordered"):
        (row,) = read_landing(spark, scratch_dir, profile).collect()
        assert (row.name, row.height, row.weight, row.car_model, row.height_in) == ("ann", "1", "2", "T", None)
