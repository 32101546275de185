"""Queries that decode Python literals, against plain Python over the rows."""

import ast
import os

import pandas as pd

from hemline.plans import catalog


def literal_list(text):
    if text is None:
        return None
    try:
        value = ast.literal_eval(text)
    except Exception:  # any malformed text parses to nothing
        return None
    return value if isinstance(value, list) else None


def first_value(items, key):
    for item in items or []:
        if isinstance(item, dict) and key in item:
            v = item[key]
            return None if v is None else str(v)
    return None


def scrape(folder):
    return pd.read_parquet(os.path.join(folder, "catalog_scrape.parquet"))


def products(folder):
    df = scrape(folder).sort_values("id_raw")
    df["sku"] = df["sku"].where(df["sku"].notna(), df["id_raw"].astype(str))
    return df.drop_duplicates("sku", keep="first")


def test_extract_attributes(spark, sf001):
    df = scrape(sf001)
    want = {r.id_raw: (first_value(literal_list(r.description), "Brand"),
                       first_value(literal_list(r.description), "About Me"))
            for r in df.itertuples()}
    got = {r.id_raw: (r.brand, r.about_me) for r in catalog.extract_attributes(spark, sf001).collect()}
    assert got == want


def test_main_material(spark, sf001):
    df = scrape(sf001).sort_values("id_raw")
    firsts = {}
    for r in df.itertuples():
        v = first_value(literal_list(r.description), "About Me")
        if v is not None and v not in firsts:
            firsts[v] = len(firsts) + 1
    want = {v: (i, None if v == "" else v.split(",", 1)[0]) for v, i in firsts.items()}
    got = {r.material_desc: (r.material_id, r.material_main)
           for r in catalog.main_material(spark, sf001).collect()}
    assert got == want


def test_product_attributes(spark, sf001):
    want = {}
    for r in products(sf001).itertuples():
        sizes = 0 if r.size is None else len(r.size.split(","))
        images = literal_list(r.images)
        clean = r.description if literal_list(r.description) is not None else "[]"
        want[r.sku] = (sizes, sizes > 1, len(images) if images is not None else 0, len(clean))
    got = {r.sku: (r.num_sizes, r.has_multiple_sizes, r.num_images, r.desc_length_chars)
           for r in catalog.product_attributes(spark, sf001).collect()}
    assert got == want


def test_product_images(spark, sf001):
    want = set()
    for r in products(sf001).itertuples():
        for i, url in enumerate(literal_list(r.images) or [], 1):
            want.add((r.sku, i, url))
    got = {(r.sku, r.image_order, r.image_url) for r in catalog.product_images(spark, sf001).collect()}
    assert got == want
