"""Raw files of a plant: export folders and small tables as CSV."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from plantgrid.plans import jobs
from plantgrid.sources import files


def test_export_folder_keeps_every_line(spark, scratch):
    name = "D7.A-B_20180101000000-20180102000000.csv"
    # made up for the test: a byte-order mark, carriage returns, quotation marks, a bad value and a repeated line
    lines = "\ufeffrow_number,date,value,status\r\n1,2018-01-01 00:00:00,1.5,0\r\n2,2018-01-01 00:00:20,\"2,5\",0\r\n"
    Path(scratch, name).write_text(lines + "2,2018-01-01 00:00:20,bad\n2,2018-01-01 00:00:20,bad\n\n", newline="")
    Path(scratch, "D7.A-B_20180102000000-20180103000000 é+%20.csv").write_text(",2018-01-02 00:00:00,3,192,extra")
    Path(scratch, "notes.csv").write_text("1,2018-01-01 00:00:00,1.5,0\n")
    got = jobs.import_export_folder(spark, scratch)
    assert got.columns == ["file_name", "point", "row_number", "date", "value", "status"]
    first, later = dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 1, 0, 0, 20)
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted(
        [
            (name, "D7.A_B", 1, first, 1.5, "0"),
            (name, "D7.A_B", 2, later, None, '5"'),
            *[(name, "D7.A_B", 2, later, None, None)] * 2,
            ("D7.A-B_20180102000000-20180103000000 é+%20.csv", "D7.A_B", None, dt.datetime(2018, 1, 2), 3.0, "192"),
        ],
        key=str,
    )


def test_small_tables_from_csv(spark, scratch):
    Path(scratch, "range_rules.csv").write_text("name min max flag\na,b 1.5  drop\nc  2 fill\n")
    Path(scratch, "sensor_bounds.csv").write_text("name,min,max\na,,1e3\n")
    Path(scratch, "feature_catalog.csv").write_text("id,tpp,interface,chn,min,max,mean,std,kks\n0,p,x,load,0,1,,,a b\n1,p,x,date,0,1,,,\n")
    rules, bounds, catalog = (files.read_table_file(spark, scratch, n).collect() for n in ("range_rules", "sensor_bounds", "feature_catalog"))
    assert [tuple(r) for r in rules] == [("a,b", 1.5, None, "drop"), ("c", None, 2.0, "fill")]
    assert [tuple(r) for r in bounds] == [("a", None, 1000.0)]
    assert [(r.id, r.chn, r.kks) for r in catalog] == [(0, "load", "a b"), (1, "date", None)]
    Path(scratch, "points.csv").write_text("feature,point\nload,b\nload,a\n")
    assert files.read_point_list(spark, f"{scratch}/points.csv") == ["b", "a"]
