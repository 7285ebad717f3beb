"""The clean log: valid events once, everything else set aside."""

from copresence.plans.cleaning import clean_log
from copresence.schema import PRESENCE_LOG


def test_clean_log_keeps_valid_events_once_and_rejects_the_rest(spark, tmp_path):
    good = [("7", 10, 1, "a"), ("07", 10, 1, "a"), (" ", 10, 2, "a")]
    bad = [(None, 1, 1, "a"), ("", 1, 1, "a"), ("7", None, 1, "a"), ("7", 1, 3, "a"), ("7", 1, None, "a"), ("7", 1, 1, None)]
    log = spark.createDataFrame([*good, good[0], *bad, bad[0]], PRESENCE_LOG)
    # Lines made up for the test, with a header and a damaged one.
    texts = ["station,ts,kind,person", "7,10,1,a", "8,11,2,b", "", "garbage", "8,11,2,b"]
    lines = spark.createDataFrame(list(enumerate(texts)), "line_no bigint, line string")
    clean = clean_log(log, lines, f"{tmp_path}/first")
    assert sorted(map(tuple, clean.collect())) == sorted([*good, ("8", 11, 2, "b")])
    rows = spark.read.parquet(f"{tmp_path}/first/rejected_rows")
    assert sorted(map(str, map(tuple, rows.collect()))) == sorted(map(str, [*bad, bad[0]]))
    rejected = spark.read.parquet(f"{tmp_path}/first/rejected_lines")
    assert sorted(map(tuple, rejected.collect())) == [(0, texts[0]), (4, texts[4])]
    again = clean_log(clean, lines, f"{tmp_path}/second")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, clean.collect()))
