"""Country tables from made-up landed files."""

import datetime as dt

from fixturelab.sources import countries


def _landed(spark, files):
    return spark.createDataFrame([(i, path, dt.datetime(2024, 1, i), bytearray(text.encode())) for i, (path, text) in files],
                                 "file_id long, path string, landed_at timestamp, content binary")


def test_landing_a_file_again_changes_only_its_rows(spark, tmp_path):
    store, rejected = str(tmp_path / "store"), str(tmp_path / "rejected")
    first = _landed(spark, enumerate([
        ("Aland/One/23_24.csv", "Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR,Extra\n01/09/23,A,B,2,0,H,x\n,,,,,,y\n1,2,3,4,5,6,7,8\n"),
        ("Aland/Two/23_24.csv", "HomeTeam,Date\nC,02/09/2023\n"), ("Aland/notes.csv", "Date\n01/01/2024\n"),
        ("Bland/full.csv", "League,Season,Date,Home,Away,HG,AG,Res\nTop,2012/2013,03/09/2012,E,F,1.0,x,D\nTop,2013,,G,,,,\n")], 1))
    countries.land_results(first, store, rejected)
    columns = countries.RESULT_COLUMNS
    one = ("Aland/One/23_24.csv", 2, "Aland", "One", "23_24", dt.date(2023, 9, 1), "A", "B", 2, 0, "H")
    two = ("Aland/Two/23_24.csv", 2, "Aland", "Two", "23_24", dt.date(2023, 9, 2), "C", None, None, None, None)
    full = [("Bland/full.csv", 2, "Bland", "Top", "12_13", dt.date(2012, 9, 3), "E", "F", 1, None, "D"),
            ("Bland/full.csv", 3, "Bland", "Top", "2013", None, "G", None, None, None, None)]

    def stored(country=None):
        return sorted((tuple(r) for r in countries.stored_results(spark, store, country).select(*columns).collect()), key=str)

    assert stored() == [one, two, *full] and stored("Bland") == full
    assert [(r.path, r.line_no) for r in spark.read.parquet(rejected).collect()] == [("Aland/One/23_24.csv", 4)]
    fields = countries.stored_results(spark, store, "Aland").where("league = 'One'").first().source_fields
    assert [tuple(f) for f in fields][-1] == ("Extra", "x")
    # The one file comes again as an error page, the other with one more line.
    countries.land_results(_landed(spark, [(8, ("Aland/One/23_24.csv", "")), (9, ("Bland/full.csv", "Home\nH\n"))]), store, rejected)
    assert stored() == [two, ("Bland/full.csv", 2, "Bland", None, None, None, "H", None, None, None, None)]
