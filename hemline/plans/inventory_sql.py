"""Reference SQL (DuckDB dialect) for the stock reports."""

from hemline.plans.sales_sql import PRODUCTS, category_group_of

STOCK = f"""
WITH {PRODUCTS},
rows_ AS (SELECT DISTINCT * FROM stock_snapshots),
known AS (SELECT r.* FROM rows_ r
          WHERE r.store_id IN (SELECT store_id FROM stores)
            AND r.sku IN (SELECT sku FROM catalog_scrape WHERE sku IS NOT NULL)),
latest AS (SELECT * FROM known WHERE snapshot_date = (SELECT max(snapshot_date) FROM known))"""

INVENTORY_STAR_SQL = f"""{STOCK}
SELECT k.snapshot_date, k.store_id, s.store_name, s.type AS store_type, k.sku, p.name AS product_name,
       p.category, k.stock_on_hand, k.reorder_point, k.last_restock_date
FROM known k JOIN stores s ON s.store_id = k.store_id JOIN prod p ON p.sku = k.sku
"""

LATEST_SNAPSHOT_SQL = f"""{STOCK}
SELECT snapshot_date, store_id, sku, stock_on_hand, reorder_point FROM latest
"""

LOW_STOCK_ALERTS_SQL = f"""{STOCK}
SELECT k.store_id, s.store_name, k.sku, p.name AS product_name, k.stock_on_hand, k.reorder_point
FROM latest k JOIN stores s ON s.store_id = k.store_id JOIN prod p ON p.sku = k.sku
WHERE k.stock_on_hand <= k.reorder_point
ORDER BY k.stock_on_hand, k.store_id, k.sku
"""

STOCK_TREND_SQL = f"""{STOCK}
SELECT snapshot_date, sum(stock_on_hand)::BIGINT AS stock FROM known GROUP BY 1
"""

STOCK_STATUS_SQL = f"""{STOCK}
SELECT max(snapshot_date) AS latest_date, sum(stock_on_hand)::BIGINT AS total_stock,
       count(*) FILTER (WHERE stock_on_hand <= reorder_point) AS low_rows
FROM latest
"""

REPLENISHMENT_KPIS_SQL = f"""{STOCK},
per AS (SELECT store_id, sku, sum(stock_on_hand) AS s, sum(reorder_point) AS r,
               max(last_restock_date) AS restock, max(snapshot_date) AS as_of
        FROM latest GROUP BY 1, 2)
SELECT store_id, sum(s)::BIGINT AS stock, sum(r)::BIGINT AS reorder, sum(s) < sum(r) AS low_flag,
       count(*) FILTER (WHERE s < r) AS skus_below,
       date_diff('day', CAST(max(restock) AS DATE), max(as_of))::INT AS days_since_restock
FROM per GROUP BY 1
"""

LOW_STOCK_HEATMAP_SQL = f"""{STOCK}
SELECT s.store_name, {category_group_of('p.category')} AS category_group,
       count(*) FILTER (WHERE k.stock_on_hand <= k.reorder_point)::DOUBLE / count(*) AS low_share
FROM latest k JOIN stores s ON s.store_id = k.store_id JOIN prod p ON p.sku = k.sku
GROUP BY 1, 2
"""

STOCKOUT_RISK_SQL = f"""{STOCK},
ol AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) AS rn
        FROM order_lines) WHERE rn = 1 AND store_id IN (SELECT store_id FROM stores)),
span AS (SELECT date_diff('day', make_date(year(min(sold_at)), 1, 1), make_date(year(max(sold_at)), 12, 31)) + 1 AS days FROM ol),
v AS (SELECT sku, sum(quantity)::DOUBLE / (SELECT days FROM span) AS velocity FROM ol GROUP BY 1),
low AS (SELECT l.*, coalesce(v.velocity, 0) AS velocity FROM latest l LEFT JOIN v ON v.sku = l.sku
        WHERE l.stock_on_hand <= l.reorder_point)
SELECT row_number() OVER (ORDER BY velocity DESC, store_id, sku, stock_on_hand)::INT AS rank,
       store_id, sku, stock_on_hand, reorder_point, velocity
FROM low ORDER BY velocity DESC, store_id, sku, stock_on_hand LIMIT 20
"""

STOCK_TREND_BY_STORE_SQL = f"""{STOCK}
SELECT snapshot_date, store_id, any_value(store_name) AS store_name, sum(stock_on_hand) AS stock
FROM known JOIN stores USING (store_id) GROUP BY 1, 2
"""

STOCK_REORDER_TREND_SQL = f"""{STOCK}
SELECT (2 - grouping(store_id) - grouping(sku))::INT AS level, snapshot_date, store_id, sku,
       sum(stock_on_hand) AS stock, sum(reorder_point) AS reorder
FROM known GROUP BY GROUPING SETS ((snapshot_date), (snapshot_date, store_id), (snapshot_date, store_id, sku))
"""

STORE_STOCK_STATUS_SQL = f"""{STOCK}
SELECT store_id, any_value(store_name) AS store_name, max(snapshot_date) AS latest_date,
       sum(stock_on_hand) AS total_stock, count(*) FILTER (WHERE stock_on_hand <= reorder_point) AS low_rows
FROM known k JOIN stores USING (store_id)
WHERE snapshot_date = (SELECT max(snapshot_date) FROM known o WHERE o.store_id = k.store_id) GROUP BY 1
"""
