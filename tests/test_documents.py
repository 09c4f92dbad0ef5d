"""Document collections: replaced as a whole, looked up by key."""

import json

import pytest
from pyspark.sql import functions as F

from tarmac.sources import documents, marts


def _marts(spark, rows):
    routes = spark.range(rows).select(F.format_string("R%03d", "id").alias("route"), F.when(F.col("id") > 0, F.col("id") / 0.5).alias("rate"))
    return {"routes": routes, "totals": spark.createDataFrame([(1, float("nan"))], "n int, share double")}


@pytest.mark.parametrize("scheme", ["", "file:"])
def test_export_replaces_and_finds_by_key(spark, tmp_path, scheme):
    target = f"{scheme}{tmp_path}/out"
    marts.export_documents(_marts(spark, 90), target, documents_per_file=10)
    got = marts.export_documents(_marts(spark, 60), target, documents_per_file=10).collect()
    assert sorted(json.loads(r["document"]).get("route") for r in got if r["collection"] == "routes") == [f"R{i:03d}" for i in range(60)]
    assert {"rate": None, "route": "R000"} in [json.loads(r["document"]) for r in got]
    assert [json.loads(r["document"]) for r in got if r["collection"] == "totals"] == [{"n": 1, "share": None}]
    folder = f"{target}/routes"
    assert len(documents.files_with(spark, folder, "route", "R042")) == 1 and len(documents.files_with(spark, folder, "rate", "84.0")) > 4
    for field, key in (("route", "R042"), ("rate", "84.0")):
        assert [json.loads(r["document"]) for r in documents.look_up(spark, folder, field, key).collect()] == [{"route": "R042", "rate": 84.0}]
    assert documents.look_up(spark, folder, "route", "R077").count() == 0  # only the earlier export had it


def test_failed_export_leaves_the_old_collection(spark, tmp_path):
    marts.export_documents(_marts(spark, 20), str(tmp_path))
    document = F.when(F.col("id") == 99, F.raise_error(F.lit("stop"))).otherwise(F.lit("{}"))
    with pytest.raises(Exception, match="stop"):
        spark.range(100).repartition(4).select(document.cast("string").alias("document")).write.format("document_files").mode(
            "overwrite").save(f"{tmp_path}/routes")
    assert documents.count_documents(f"{tmp_path}/routes") == documents.read_collection(spark, f"{tmp_path}/routes").count() == 20


def test_other_targets(spark, tmp_path):
    sent = marts.export_documents({"routes": _marts(spark, 5)["routes"]}, str(tmp_path), target_format="text")
    assert sent.count() == spark.read.text(f"{tmp_path}/routes").count() == 5
