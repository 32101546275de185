"""Write small hand-made input tables with the production schemas.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from hemline.schemas import TABLES

STORES = [(100, "Online Store", "Online", "Online", dt.date(2015, 3, 1)),
          (101, "High Street Store", "London", "Physical", dt.date(2010, 1, 1))]


def catalog_row(id_raw, sku, name="Acme tee", category="Tops", price="£10.00", size="S,M",
                description="[{'Brand': 'Acme'}]", images="['a']", color="Black"):
    return (id_raw, f"https://shop.example/p/{id_raw}", name, size, category, price, color, sku,
            description, images)


def line(tid, order, sold_at, sku="A", qty=1, price="10.00", disc="0.00", margin="0.50",
         store=100, customer=1, pay="PayPal", loaded_at=None):
    return (tid, order, sold_at, store, customer, sku, qty, Decimal(price), Decimal(disc),
            Decimal(margin), pay, loaded_at or sold_at)


def write(spark, **tables) -> str:
    """Write the given tables (name=rows) into a fresh folder; others empty."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    defaults = {"stores": STORES, "brand_families": [], "shoppers": [], "stock_snapshots": [],
                "catalog_scrape": [], "order_lines": [], "returns": [], "purchase_prices": []}
    defaults.update(tables)
    for name, rows in defaults.items():
        spark.createDataFrame(rows, TABLES[name]).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
