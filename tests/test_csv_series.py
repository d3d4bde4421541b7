"""CSV files to series; the lines here are made up for the test."""

from tessera.sources import csv_series


def test_columns_by_name_copies_and_unreadable_lines(spark, tmp_path):
    files = {
        "taxi_counts/a": "feed_id,zone_id,num_orders,datetime\n1,7,5,2018-03-25 02:10:00\n1,7,5,2018-03-25 02:10:00\n1,7,,2018-03-25 02:00:00\n1,x,3,2018-03-25 02:20:00\n",
        "taxi_counts/b": "feed_id,zone_id,num_orders,datetime\n1,7,9,soon\n2,7,4,2018-03-01 00:00:00\n",
        "flow_history/a": "site_id,year,month,volume\n Ab ,1990,2,1.5\nAb,1990,1,NaN\nAb,1990,13,2\n",
        "flow_holdout/a": "volume,month,year,site_id\n0.1,1,2006,Ab\n2\n",
        "daily_wide/a": "b,row_no,a\n1.5,9,\n2.5,4,NaN\n",
    }
    for name, text in files.items():
        table, part = name.split("/")
        (tmp_path / "in" / f"{table}.csv").mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / f"{table}.csv" / f"{part}.csv").write_text(text)
    got = csv_series.ingest(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert {(r.source, r.series_id, r.t, r.ts and str(r.ts), r.value) for r in got} == {
        ("taxi_counts", "7/1", 0, "2018-03-25 02:00:00", None),
        ("taxi_counts", "7/1", 1, "2018-03-25 02:10:00", 5.0),
        ("taxi_counts", "7/2", 0, "2018-03-01 00:00:00", 4.0),
        ("flow_history", "Ab", 0, "1990-01-01 00:00:00", None),
        ("flow_history", "Ab", 1, "1990-02-01 00:00:00", 1.5),
        ("flow_holdout", "Ab", 0, "2006-01-01 00:00:00", 0.1),
        ("daily_wide", "a", 0, None, None), ("daily_wide", "a", 1, None, None),
        ("daily_wide", "b", 0, None, 2.5), ("daily_wide", "b", 1, None, 1.5),
    }
    assert len(got) == 10
    aside = spark.read.parquet(str(tmp_path / "out/unreadable")).collect()
    assert {(r.source, r.file[-5:], r.line) for r in aside} == {
        ("taxi_counts", "a.csv", "1,x,3,2018-03-25 02:20:00"), ("taxi_counts", "b.csv", "1,7,9,soon"),
        ("flow_history", "a.csv", "Ab,1990,13,2.0"), ("flow_holdout", "a.csv", "2")}
