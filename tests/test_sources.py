"""Raw text folders, landed-text line splitting and the has-rows check."""

from __future__ import annotations

from stationflow.operators.silver import has_rows
from stationflow.plans.end_to_end import member_lines
from stationflow.sources.tables import scan_year_text_files


def test_year_folders_give_year_and_file(spark, tmp_path):
    # Raw files made up for the test, one folder per year.
    for year, name, text in [(1929, "a.csv", "x 1\ny 2\n"), (1930, "b.csv", "z 3")]:
        (tmp_path / str(year)).mkdir()
        (tmp_path / str(year) / name).write_text(text)
    got = sorted(tuple(r) for r in scan_year_text_files(spark, str(tmp_path)).collect())
    assert got == [(1929, "1929/a.csv", "x 1"), (1929, "1929/a.csv", "y 2"), (1930, "1930/b.csv", "z 3")]


def test_member_lines_split_at_any_line_end(spark):
    texts = spark.createDataFrame(
        [(1929, "a\r\nb\rc\nd\n"), (1930, "only"), (1931, "x\n\ny\r\n"), (1932, "")], "YEAR int, text string")
    got = [tuple(r) for r in member_lines(texts).collect()]
    assert got == [(1929, "a"), (1929, "b"), (1929, "c"), (1929, "d"), (1930, "only"),
                   (1931, "x"), (1931, ""), (1931, "y"), (1932, "")]


def test_has_rows(spark):
    assert has_rows(spark.range(3)).first()["has_rows"] is True
    assert has_rows(spark.range(0)).first()["has_rows"] is False
