"""Reference SQL (DuckDB dialect) for the margin, stock value and reorder reports."""

from hemline.plans.inventory_sql import STOCK
from hemline.plans.sales_sql import LINES, WITH_STAR, category_group_of

STORE_KPIS_MONTHLY_SQL = f"""{WITH_STAR}
SELECT store_id, store_name, strftime(sold_at, '%Y-%m') AS year_month, sum(amount) AS revenue, sum(profit) AS profit,
       sum(profit)::DOUBLE / nullif(sum(amount)::DOUBLE, 0) AS margin,
       count(DISTINCT order_id) AS orders, count(*) AS lines, sum(quantity) AS units,
       sum(amount)::DOUBLE / count(DISTINCT order_id) AS aov,
       count(*)::DOUBLE / count(DISTINCT order_id) AS lines_per_order,
       sum(quantity)::DOUBLE / count(DISTINCT order_id) AS units_per_order,
       avg(unit_price::DOUBLE) AS avg_unit_price
FROM star GROUP BY ALL
"""

DISCOUNT_EFFECT_SQL = f"""{WITH_STAR}
SELECT discount, category, sum(amount) AS revenue, sum(profit) AS profit, sum(quantity) AS units, count(*) AS lines,
       sum(profit)::DOUBLE / nullif(sum(amount)::DOUBLE, 0) AS margin
FROM star GROUP BY ALL
"""

NET_REVENUE_SQL = f"""{WITH_STAR},
back AS (SELECT transaction_id, sum(refund) AS refund, sum(quantity) AS units FROM returns GROUP BY 1),
sums AS (
  SELECT strftime(s.sold_at, '%Y-%m') AS year_month, s.category, coalesce(sum(s.amount), 0) AS revenue,
         coalesce(sum(b.refund), 0) AS refunds, coalesce(sum(s.quantity), 0) AS units,
         coalesce(sum(b.units), 0) AS returned_units
  FROM star s FULL JOIN back b ON b.transaction_id = s.transaction_id GROUP BY 1, 2)
SELECT year_month, category, revenue, refunds, revenue - refunds AS net_revenue, units, returned_units,
       returned_units::DOUBLE / nullif(units, 0) AS return_rate
FROM sums
"""

STOCK_VALUE_SQL = f"""{STOCK},
costed AS (
  SELECT k.*, {category_group_of('p.category')} AS category_group,
         (SELECT max_by(c.unit_cost, c.valid_from) FROM purchase_prices c
          WHERE c.sku = k.sku AND c.valid_from <= k.snapshot_date) AS cost
  FROM known k JOIN prod p ON p.sku = k.sku)
SELECT snapshot_date, store_id, category_group, sum(stock_on_hand) AS units,
       coalesce(sum(stock_on_hand * cost), 0) AS value,
       coalesce(sum(stock_on_hand) FILTER (WHERE cost IS NULL), 0) AS unpriced_units
FROM costed GROUP BY ALL
"""

REORDER_PLAN_SQL = f"""{STOCK}, {LINES},
counts AS (
  SELECT store_id, sku, snapshot_date, min(stock_on_hand) AS stock,
         lag(snapshot_date) OVER (PARTITION BY store_id, sku ORDER BY snapshot_date) AS before
  FROM known GROUP BY 1, 2, 3),
paced AS (
  SELECT c.*, (SELECT coalesce(sum(quantity), 0) FROM lines l
               WHERE l.store_id = c.store_id AND l.sku = c.sku AND l.sold_at::DATE > c.before
                 AND l.sold_at::DATE <= c.snapshot_date)::DOUBLE / (snapshot_date - before) AS pace
  FROM counts c)
SELECT store_id, sku, max(snapshot_date) AS snapshot_date, max_by(stock, snapshot_date) AS stock,
       arg_max_null(pace, snapshot_date) AS pace,
       max_by(stock, snapshot_date)::DOUBLE / nullif(arg_max_null(pace, snapshot_date), 0) AS days_of_cover,
       30 * max(pace) AS suggested_reorder_point
FROM paced GROUP BY 1, 2
"""
