"""CSV files with differing headers, read under one saved schema."""

import pytest

from tarmac.sources import drifting_files as files

# Made-up files: other orders, missing and further columns, odd values, lines that don't fit, a header alone, nothing.
FILES = {
    "a.csv": 'ID,NAME,NOTE\n1,Anna,"x, ""y"" \\ z"\n2,,""\n',
    "b.csv": '\ufeffEXTRA,NOTE,ID\n?,"two\r\nlines",3\n?, blanks ,4\n',
    "sub/c.csv": "ID,NAME,NOTE\n5,Énid\n6,Ed,ok\n7,too,many,values\n",
    "d.csv": "NOTE,NAME,ID\n",
    "e.csv": "",
}


@pytest.fixture
def folder(tmp_path):
    for name, text in FILES.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(text.encode())
    return tmp_path / "in"


def test_files_are_matched_by_name(spark, folder, tmp_path):
    rows, malformed = files.ingest_folder(spark, str(folder), f"{tmp_path}/table", ["ID", "NAME", "NOTE"])
    assert sorted(map(tuple, rows.collect())) == [
        ("1", "Anna", 'x, "y" \\ z'), ("2", None, ""), ("3", None, "two\r\nlines"), ("4", None, " blanks "), ("6", "Ed", "ok")]
    bad = malformed.collect()
    assert [(r["source_file"].rsplit("/", 1)[1], r["lines"]) for r in bad] == [("c.csv", 2)] and "nid" in bad[0]["example"]


def test_later_loads_use_the_saved_schema(spark, folder, tmp_path):
    files.ingest_folder(spark, str(folder), f"{tmp_path}/table", ["ID", "NOTE"])
    rows, _ = files.ingest_folder(spark, str(folder), f"{tmp_path}/table", ["SOMETHING", "ELSE"])
    assert rows.columns == ["ID", "NOTE"] and rows.count() == 5


def test_one_read_for_each_header(spark, tmp_path):
    for i in range(60):
        (tmp_path / f"{i}.csv").write_text(f"A,B\n{i},x\n" if i % 2 else f"B,A\nx,{i}\n")
    assert {h: len(f) for h, f in files.headers(spark, str(tmp_path)).items()} == {"A,B": 30, "B,A": 30}
    read = files.read_by_name(spark, str(tmp_path), ["A"])
    assert sorted(int(r["A"]) for r in read.collect()) == list(range(60))
    assert read._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 2
