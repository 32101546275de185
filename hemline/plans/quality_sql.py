"""Reference SQL (DuckDB dialect) for the data-quality checks."""

TABLE_VOLUMES_SQL = """
SELECT * FROM (VALUES
  ('catalog_scrape.rows', (SELECT count(*) FROM catalog_scrape)),
  ('order_lines.rows', (SELECT count(*) FROM order_lines)),
  ('stock_snapshots.rows', (SELECT count(*) FROM stock_snapshots)),
  ('shoppers.rows', (SELECT count(*) FROM shoppers)),
  ('stores.rows', (SELECT count(*) FROM stores)),
  ('order_lines.orders', (SELECT count(DISTINCT order_id) FROM order_lines)),
  ('order_lines.lines', (SELECT count(DISTINCT transaction_id) FROM order_lines)),
  ('stock_snapshots.skus', (SELECT count(DISTINCT sku) FROM stock_snapshots))
) AS t(check_name, observed)
"""

TABLE_VOLUMES_SQL = f"""
SELECT check_name AS "check", observed::BIGINT AS observed, observed > 0 AS passed
FROM ({TABLE_VOLUMES_SQL})
"""

ORPHAN_KEYS_SQL = """
WITH l AS (SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) AS rn
             FROM order_lines) WHERE rn = 1),
s AS (SELECT DISTINCT * FROM stock_snapshots),
c AS (SELECT * FROM (VALUES
  ('order_lines.sku', (SELECT count(*) FROM l WHERE sku IS NOT NULL AND sku NOT IN (SELECT sku FROM catalog_scrape WHERE sku IS NOT NULL))),
  ('order_lines.store_id', (SELECT count(*) FROM l WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL))),
  ('order_lines.customer_id', (SELECT count(*) FROM l WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL))),
  ('stock_snapshots.sku', (SELECT count(*) FROM s WHERE sku IS NOT NULL AND sku NOT IN (SELECT sku FROM catalog_scrape WHERE sku IS NOT NULL))),
  ('stock_snapshots.store_id', (SELECT count(*) FROM s WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)))
) AS t(check_name, observed))
SELECT check_name AS "check", observed::BIGINT AS observed, observed = 0 AS passed FROM c
"""

KEY_VIOLATIONS_SQL = """
WITH c AS (SELECT * FROM (VALUES
  ('catalog_scrape.sku.null', (SELECT count(*) FILTER (WHERE sku IS NULL) FROM catalog_scrape)),
  ('catalog_scrape.sku.duplicate', (SELECT count(sku) - count(DISTINCT sku) FROM catalog_scrape)),
  ('catalog_scrape.category.null', (SELECT count(*) FILTER (WHERE category IS NULL) FROM catalog_scrape)),
  ('catalog_scrape.color.null', (SELECT count(*) FILTER (WHERE color IS NULL) FROM catalog_scrape)),
  ('order_lines.transaction_id.duplicate', (SELECT count(*) - count(DISTINCT transaction_id) FROM order_lines)),
  ('shoppers.customer_id.duplicate', (SELECT count(*) - count(DISTINCT customer_id) FROM shoppers)),
  ('stock_snapshots.key.duplicate', (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT snapshot_date, store_id, sku FROM stock_snapshots)) FROM stock_snapshots))
) AS t(check_name, observed))
SELECT check_name AS "check", observed::BIGINT AS observed, observed = 0 AS passed FROM c
"""
