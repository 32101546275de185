"""Reference SQL (DuckDB dialect) for the reports on how sales held up over time."""

from hemline.plans.sales_sql import WITH_STAR

CUSTOMER_RETENTION_SQL = f"""{WITH_STAR},
bought AS (SELECT DISTINCT customer_id, date_trunc('month', sale_date) AS m FROM star),
first AS (SELECT customer_id, min(m) AS cohort FROM bought WHERE customer_id IS NOT NULL GROUP BY 1),
size AS (SELECT cohort, count(*) AS customers FROM first GROUP BY 1),
grid AS (SELECT cohort, customers, unnest(generate_series(cohort, (SELECT max(m) FROM bought),
                                                          INTERVAL 1 MONTH)) AS m FROM size)
SELECT strftime(g.cohort, '%Y-%m') AS cohort_month, date_diff('month', g.cohort, g.m)::INT AS months_since,
       any_value(g.customers) AS customers, count(b.customer_id) AS active,
       count(b.customer_id)::DOUBLE / any_value(g.customers) AS retention
FROM grid g LEFT JOIN (first JOIN bought b USING (customer_id)) AS b ON b.cohort = g.cohort AND b.m = g.m
GROUP BY g.cohort, g.m
"""

REVENUE_RESTATEMENT_SQL = """
WITH r AS (SELECT DISTINCT transaction_id, loaded_at, date_trunc('month', sold_at)::DATE AS m,
                  round(round(list_price * (1 - discount), 2) * quantity, 2) AS amount FROM order_lines),
months AS (SELECT DISTINCT m FROM r),
closed AS (
  SELECT month, transaction_id, arg_max(m, loaded_at) AS m, arg_max(amount, loaded_at) AS amount
  FROM (SELECT months.m AS month, r.* FROM months JOIN r ON r.loaded_at < months.m + INTERVAL 1 MONTH)
  GROUP BY 1, 2),
final AS (SELECT transaction_id, arg_max(m, loaded_at) AS m, arg_max(amount, loaded_at) AS amount
          FROM r GROUP BY 1),
both_ AS (SELECT coalesce(c.m, f.m) AS m, c.amount AS before, f.amount AS after
          FROM (SELECT * FROM closed WHERE m = month) c
          FULL JOIN final f ON f.transaction_id = c.transaction_id AND f.m = c.m)
SELECT strftime(m, '%Y-%m') AS year_month, coalesce(sum(before), 0) AS closed_revenue,
       coalesce(sum(after), 0) AS final_revenue, coalesce(sum(after), 0) - coalesce(sum(before), 0) AS restated,
       count(*) FILTER (WHERE before IS NULL) AS added_lines,
       count(*) FILTER (WHERE after IS NULL) AS removed_lines,
       count(*) FILTER (WHERE before <> after) AS changed_lines
FROM both_ GROUP BY m
"""

FORECAST_BACKTEST_SQL = f"""{WITH_STAR},
b AS (SELECT min(sale_date) AS d0, max(sale_date) AS d1 FROM star),
grid AS (SELECT c.category, d.t, coalesce(x.y, 0) AS y, d.t > date_diff('day', d0, d1) - 30 AS test
         FROM (SELECT DISTINCT category FROM star) c
         CROSS JOIN (SELECT unnest(range(0, date_diff('day', d0, d1) + 1)) AS t, d0, d1 FROM b) d
         LEFT JOIN (SELECT category, date_diff('day', (SELECT d0 FROM b), sale_date) AS t, sum(amount) AS y
                    FROM star GROUP BY 1, 2) x ON x.category = c.category AND x.t = d.t),
fit AS (SELECT category, regr_slope(y, t) AS slope, regr_intercept(y, t) AS start
        FROM grid WHERE NOT test GROUP BY 1 HAVING count(*) >= 2)
SELECT category, sum(y) AS actual, sum(start + slope * t) AS forecast, avg(abs(start + slope * t - y)) AS mae
FROM grid JOIN fit USING (category) WHERE test GROUP BY 1
"""
