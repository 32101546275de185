"""Lasting brand keys on small made-up catalogs and against the brand master."""

from pyspark.sql import functions as F

from hemline.operators.keys import register_keys
from hemline.plans import brand_keys, brands
from hemline.session import fresh_work_path


def catalog(spark, *names):
    return spark.createDataFrame(list(enumerate(names, 1)), "id_raw long, name string")


def test_old_keys_stay_and_new_ones_follow(spark):
    base = fresh_work_path(spark, "keys_test")
    first = catalog(spark, "Northwindshire tee", "Zed shoe", None, "Zed sock", "É")
    before = {r.brand: r for r in brand_keys.refresh_brand_keys(first, base).collect()}
    assert {b: r.brand_id for b, r in before.items()} == {"Northwindshire": 1, "Zed": 2, "É": 3}
    assert before["É"].brand_master_id is None and before["É"].brand_canonical is None
    more = catalog(spark, "NORTHWINDSHIRE hat", "Acme coat", "Zed shoe")
    after = {r.brand: r for r in brand_keys.refresh_brand_keys(more, base).collect()}
    assert {b: r.brand_id for b, r in after.items()} == {
        "Northwindshire": 1, "Zed": 2, "É": 3, "NORTHWINDSHIRE": 4, "Acme": 5}
    assert after["NORTHWINDSHIRE"].brand_master_id == 1 == after["Northwindshire"].brand_master_id
    assert after["Northwindshire"].brand_canonical == "NORTHWINDSHIRE"
    again = {r.brand: r for r in brand_keys.refresh_brand_keys(first, base).collect()}
    assert again == after


def test_a_register_without_members(spark):
    none = spark.createDataFrame([], "member string, at long")
    assert register_keys(none, fresh_work_path(spark, "keys_test"), "at").count() == 0


def test_masters_group_like_the_brand_master(spark, sf0001):
    got = brand_keys.brand_keys_refresh(spark, sf0001).checkpoint()
    ids = [r.brand_id for r in got.select("brand_id").orderBy("brand_id").collect()]
    assert ids == list(range(1, len(ids) + 1))
    assert got.where("is_new").agg(F.min("brand_id")).first()[0] > got.where("NOT is_new").agg(F.max("brand_id")).first()[0]
    # The brand master leaves out spellings that only repeated skus have.
    master = brands.brand_master_build(spark, sf0001).select(F.col("alias_text").alias("brand"), "brand_master_id")
    both = got.select("brand", F.col("brand_master_id").alias("lasting")).join(master, "brand")
    pairs = both.select("lasting", "brand_master_id").distinct()
    assert both.count() == master.count()
    assert pairs.count() == pairs.select("lasting").distinct().count() == pairs.select("brand_master_id").distinct().count()
