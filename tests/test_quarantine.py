"""Sound records are loaded, wrong measures set their record aside."""

import os

from frames import objects_frame

from sluice.plans import landing_jobs
from sluice.plans.quarantine import QUARANTINE_TABLE, SOUND_TABLE, checked_records, quarantine_load, quarantined_records, sound_records
from sluice.sources.landing import line_records


def test_faults_and_their_reasons(spark):
    # Made-up measures, right and wrong.
    heights = ["70", " 7.05e1 ", "", "  ", "NA", " null ", "5ft 9in", "?", "0", "-1", "0.0", "+70", "inf", "1e"]
    lines = "\n".join(f'p{k},"{h}",150' for k, h in enumerate(heights))
    objs = objects_frame(spark, [
        ("r/a.csv", f"name, Height In ,weight_lb\n{lines}\n"),
        ("r/b.json", '{"name": "q", "height_in": -2, "weight_lb": "heavy", "shoe": 44}\n{"name": "r", "height_in": null}\n'),
        ("r/c.csv", "name,height_in,HEIGHT_IN\ns,,70\nt,,tall\n"),
    ])
    checked = checked_records(line_records(objs))
    wrong = {(r.file_key, r.row_no): r for r in quarantined_records(checked).collect()}
    reasons = {k: [tuple(f) for f in r.faults] for k, r in wrong.items()}
    text, low = {6, 7, 12, 13}, {8, 9, 10}
    want = {("r/a.csv", k + 1): [("height_in", heights[k], "text" if k in text else "not_positive")] for k in text | low}
    assert reasons == want | {
        ("r/b.json", 1): [("height_in", "-2", "not_positive"), ("weight_lb", "heavy", "text")],
        ("r/c.csv", 2): [("height_in", "tall", "text")],
    }
    assert ("shoe", "44") in [tuple(f) for f in wrong["r/b.json", 1].fields]
    sound = {r.name: r for r in sound_records(checked).collect()}
    assert set(sound) == {f"p{k}" for k in range(len(heights)) if k not in text | low} | {"r", "s"}
    assert sound["p1"].height_m == 70.5 * 0.0254 and sound["p4"].height_m is None and sound["r"].weight_kg is None


def test_each_record_ends_in_one_table(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.001")
    for _ in range(2):
        faults = quarantine_load(spark, tables, scratch_dir).collect()
    sound, aside = (
        [(r.file_key, r.row_no) for r in spark.read.parquet(f"{scratch_dir}/{name}").collect()] for name in (SOUND_TABLE, QUARANTINE_TABLE)
    )
    assert faults and set(aside) == {(f.file_key, f.row_no) for f in faults} and not set(sound) & set(aside)
    records = landing_jobs.landing_file_audit(spark, tables).agg({"records": "sum"}).collect()[0][0]
    assert len(sound) + len(aside) == records
