"""Reference SQL (DuckDB dialect) for the reports that set the catalog beside sales and stock."""

from hemline.plans.catalog_sql import PRICE, PRODUCTS_ALL
from hemline.plans.inventory_sql import STOCK
from hemline.plans.sales_sql import LINES, STAR, WITH_STAR, brand_of

CATEGORY_LEADERS_SQL = f"""{WITH_STAR}, {PRODUCTS_ALL},
v AS (SELECT 'products' AS ranking, 20 AS k, category, count(*) AS value FROM products GROUP BY category
      UNION ALL SELECT 'revenue', 10, category, sum(amount) FROM star GROUP BY category),
r AS (SELECT ranking, row_number() OVER (PARTITION BY ranking ORDER BY value DESC, category)::INT AS rank,
             category, value, k FROM v WHERE category IS NOT NULL)
SELECT ranking, rank, category, value FROM r WHERE rank <= k
"""

BRAND_SLICER_TOTALS_SQL = f"""{STOCK}, {LINES}, {STAR}, {PRODUCTS_ALL},
edge AS (SELECT quantile_cont({PRICE}::DOUBLE, 0.66) AS q66 FROM products),
high AS (SELECT sku, {brand_of('name')} AS brand FROM prod, edge WHERE {PRICE} > q66),
facts AS (SELECT sku, 1 AS line, amount, 0 AS counted, 0 AS stock FROM star
          WHERE sale_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
          UNION ALL SELECT sku, 0, 0, 1, stock_on_hand FROM known
          WHERE snapshot_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31')
SELECT brand, sum(line) AS lines, sum(amount) AS revenue, sum(counted) AS stock_rows, sum(stock) AS stock
FROM facts JOIN high USING (sku) GROUP BY 1
"""

BEST_SELLER_STOCKOUTS_SQL = f"""{STOCK}, {LINES},
units AS (SELECT sku, sum(quantity) AS units FROM lines
          WHERE store_id IN (SELECT store_id FROM stores) GROUP BY 1),
ranked AS (SELECT sku, 1 + 5 * (row_number() OVER (ORDER BY coalesce(units, 0) DESC, sku) - 1)
                           // count(*) OVER () AS popularity
           FROM (SELECT DISTINCT sku FROM known) LEFT JOIN units USING (sku))
SELECT s.type AS store_type, popularity::INT AS popularity, count(*) AS counts,
       count(*) FILTER (WHERE stock_on_hand <= 0) AS out_of_stock,
       count(*) FILTER (WHERE stock_on_hand <= 0)::DOUBLE / count(*) AS out_share
FROM known JOIN ranked USING (sku) JOIN stores s USING (store_id) GROUP BY 1, 2
"""
