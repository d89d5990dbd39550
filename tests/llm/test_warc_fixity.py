"""Replica audits find exactly the records that a test damages on purpose."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridlens.llm.warc_fixity import archive, audit


def test_planted_damage(spark):
    pages = spark.range(5000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://a.b/"), "id").alias("url"),
                                     F.repeat(F.lit("<p>é</p>"), (F.col("id") % 90 + 1).cast("int")).alias("html"))
    records = archive(pages, per_file=700)
    spots = records.filter("id in (3, 699, 700, 4999)").select("file", "offset", "id").collect()
    spot = {r.id: (r.file, r.offset) for r in spots}
    broken = (records.filter("id <> 700").withColumn("digest", F.when(F.col("id").isin(3, 699), "00").otherwise(F.col("digest")))
              .unionByName(records.filter("id = 4999").withColumn("offset", F.col("offset") + 10**7)))
    found = {((r.file, r.offset), r.fault) for r in audit(records, broken).collect()}
    assert found == {(spot[3], "damaged"), (spot[699], "damaged"), (spot[700], "missing"),
                     ((spot[4999][0], spot[4999][1] + 10**7), "extra")}
    assert audit(records, records).collect() == []


def test_nulls_and_empty_table(spark):
    pages = spark.createDataFrame([(None, None, None), (1, None, "x"), (1, None, "x")], "page_id long, url string, html string")
    records = archive(pages)
    assert records.select("file", "offset").distinct().count() == 3
    assert {r.fault for r in audit(records, records.filter("file = 0")).collect()} == {"missing"}
    assert audit(records.limit(0), records.limit(0)).collect() == []
