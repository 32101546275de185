"""Reference SQL (DuckDB dialect) for the sales reports.

Each constant states, in plain SQL over the input tables, what the Spark
query of the same name returns; the test suite runs both and compares.
"""

# Unicode white space as Python sees it, as an RE2 character class body.
WS_BODY = (r"\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
           r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}")


def brand_of(col: str) -> str:
    """SQL for the leading capitalised words of a product name."""
    ws = f"[{WS_BODY}]"
    trimmed = f"regexp_replace({col}, '^{ws}+|{ws}+$', '', 'g')"
    lead = f"regexp_extract({trimmed}, '^\\p{{Lu}}[^{WS_BODY}]*(?:{ws}+\\p{{Lu}}[^{WS_BODY}]*)*')"
    first = f"regexp_extract({trimmed}, '^[^{WS_BODY}]+')"
    return (f"(CASE WHEN {col} IS NULL OR {col} = '' THEN NULL "
            f"WHEN {trimmed} = '' THEN 'Unknown' "
            f"WHEN {lead} <> '' THEN regexp_replace({lead}, '{ws}+', ' ', 'g') "
            f"ELSE {first} END)")


def category_group_of(col: str) -> str:
    groups = [
        ("Outerwear", ["coat", "jacket", "trench", "puffer"]),
        ("Sweats & Knitwear", ["hoodie", "sweat", "jumper", "knit"]),
        ("Tops", ["shirt", "tee", "t-shirt", "top"]),
        ("Bottoms", ["jean", "denim", "trouser", "pant"]),
        ("Dresses & Skirts", ["dress", "skirt"]),
        ("Footwear", ["shoe", "trainer", "boot", "sneaker"]),
    ]
    whens = " ".join(
        "WHEN " + " OR ".join(f"contains(lower({col}), '{w}')" for w in words) + f" THEN '{g}'"
        for g, words in groups)
    return f"(CASE {whens} ELSE 'Other' END)"


def short_brand_of(col: str) -> str:
    t = f"trim({col}, ' ')"
    t2 = f"(CASE WHEN instr({t}, ',') > 0 THEN trim(substr({t}, instr({t}, ',') + 1, 200), ' ') ELSE {t} END)"
    tok = f"replace(replace(replace(split_part({t2}, ' ', 1), '.', ''), ',', ''), '’', '')"
    return f"(CASE WHEN {col} IS NULL OR {tok} = '' THEN 'Unknown' ELSE {tok} END)"


LINES = """
lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) AS rn
    FROM order_lines) WHERE rn = 1
)"""

PRODUCTS = """
prod AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY id_raw) AS rn
    FROM catalog_scrape WHERE sku IS NOT NULL) WHERE rn = 1
)"""

CUSTOMERS = """
cust AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn
    FROM shoppers) WHERE rn = 1
)"""

STAR = f"""
star AS (
  SELECT l.transaction_id, l.order_id, l.sold_at, CAST(l.sold_at AS DATE) AS sale_date,
         l.store_id, s.store_name, s.type AS store_type, s.region AS store_region,
         l.customer_id, l.sku, p.name AS product_name, p.category, p.images,
         {brand_of('p.name')} AS brand,
         {category_group_of('p.category')} AS category_group,
         l.quantity, l.payment_method, l.discount,
         round(l.list_price * (1 - l.discount), 2) AS unit_price,
         round(round(l.list_price * (1 - l.discount), 2) * l.quantity, 2) AS amount,
         round(round(l.list_price * (1 - l.margin), 2) * l.quantity, 2) AS cost,
         round(round(l.list_price * (1 - l.discount), 2) * l.quantity, 2)
           - round(round(l.list_price * (1 - l.margin), 2) * l.quantity, 2) AS profit
  FROM lines l JOIN stores s ON s.store_id = l.store_id
  JOIN prod p ON p.sku = l.sku
  WHERE p.category IS NOT NULL
)"""

WITH_STAR = f"WITH {LINES}, {PRODUCTS}, {STAR}"
WITH_STAR_CUST = f"WITH {LINES}, {PRODUCTS}, {CUSTOMERS}, {STAR}"

SALES_STAR_SQL = f"""{WITH_STAR_CUST}
SELECT transaction_id, order_id, sold_at, store_name, store_type, s.customer_id,
       c.region AS customer_region, sku, product_name, category, brand, quantity,
       amount AS total_amount, cost AS total_cost, profit, payment_method
FROM star s LEFT JOIN cust c ON c.customer_id = s.customer_id
"""

FILTER_SALES_SQL = f"""{WITH_STAR}
SELECT transaction_id, sold_at, store_name, category, amount
FROM star
WHERE sale_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30' AND store_name = 'Online Store'
"""

SALES_KPIS_SQL = f"""{WITH_STAR}
SELECT sum(amount) AS revenue, sum(profit) AS profit,
       CASE WHEN sum(amount) = 0 THEN NULL ELSE sum(profit)::DOUBLE / sum(amount)::DOUBLE END AS margin,
       count(DISTINCT order_id) AS orders, count(*) AS lines, sum(quantity) AS units,
       CASE WHEN count(DISTINCT order_id) = 0 THEN NULL ELSE sum(amount)::DOUBLE / count(DISTINCT order_id) END AS aov,
       CASE WHEN count(DISTINCT order_id) = 0 THEN NULL ELSE count(*)::DOUBLE / count(DISTINCT order_id) END AS lines_per_order,
       CASE WHEN count(DISTINCT order_id) = 0 THEN NULL ELSE sum(quantity)::DOUBLE / count(DISTINCT order_id) END AS units_per_order,
       avg(unit_price::DOUBLE) AS avg_unit_price
FROM star
"""

REVENUE_TREND_SQL = f"""{WITH_STAR}
SELECT sale_date, sum(amount) AS revenue, sum(profit) AS profit FROM star GROUP BY 1
"""

REVENUE_BY_CHANNEL_SQL = f"""{WITH_STAR}
SELECT store_type, sum(amount) AS revenue,
       sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (), 0)::DOUBLE AS share
FROM star GROUP BY 1
"""

REVENUE_BY_CUSTOMER_REGION_SQL = f"""{WITH_STAR_CUST}
SELECT c.region AS customer_region, sum(amount) AS revenue,
       sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (), 0)::DOUBLE AS share
FROM star s LEFT JOIN cust c ON c.customer_id = s.customer_id GROUP BY 1
"""

ORDERS_HEATMAP_SQL = f"""{WITH_STAR}
SELECT isodow(sale_date)::INT AS weekday_no, dayname(sale_date) AS weekday,
       hour(sold_at)::INT AS hour, count(DISTINCT order_id) AS orders
FROM star GROUP BY 1, 2, 3
"""

STORE_PERFORMANCE_SQL = f"""{WITH_STAR}
SELECT store_id, store_name, sum(amount) AS revenue, count(DISTINCT order_id) AS orders,
       sum(amount)::DOUBLE / count(DISTINCT order_id) AS aov
FROM star GROUP BY 1, 2
"""

PAYMENT_MIX_SQL = f"""{WITH_STAR}
SELECT payment_method, count(DISTINCT order_id) AS orders FROM star GROUP BY 1
"""

PRODUCT_PROFITABILITY_SQL = f"""{WITH_STAR}
SELECT product_name, sum(amount) AS revenue, sum(cost) AS cost, sum(profit) AS profit,
       sum(quantity) AS units,
       CASE WHEN sum(amount) = 0 THEN NULL ELSE sum(profit)::DOUBLE / sum(amount)::DOUBLE END AS margin
FROM star GROUP BY 1
"""

CATEGORY_PERFORMANCE_SQL = f"""{WITH_STAR}
SELECT category, sum(amount) AS revenue, sum(profit) AS profit,
       count(DISTINCT order_id) AS orders, avg(unit_price::DOUBLE) AS avg_unit_price
FROM star GROUP BY 1
"""

CATEGORY_MONTH_MATRIX_SQL = f"""{WITH_STAR},
cats AS (SELECT DISTINCT category FROM star),
months AS (SELECT DISTINCT strftime(sold_at, '%Y-%m') AS year_month FROM star),
cells AS (SELECT category, strftime(sold_at, '%Y-%m') AS year_month, sum(amount) AS revenue
          FROM star GROUP BY 1, 2)
SELECT c.category, m.year_month, coalesce(x.revenue, 0)::DECIMAL(28,2) AS revenue
FROM cats c CROSS JOIN months m
LEFT JOIN cells x ON x.category = c.category AND x.year_month = m.year_month
"""

MONTHLY_REVENUE_BY_YEAR_SQL = f"""{WITH_STAR}
SELECT year(sold_at)::INT AS year, month(sold_at)::INT AS month, sum(amount) AS revenue
FROM star GROUP BY 1, 2
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""{WITH_STAR}
SELECT n AS lines_in_order, count(*) AS orders
FROM (SELECT order_id, count(*) AS n FROM star GROUP BY 1) GROUP BY 1
"""

ORDERS_BY_PRICE_BIN_SQL = f"""{WITH_STAR}
SELECT (floor(unit_price / 10) * 10)::BIGINT AS price_bin, count(DISTINCT order_id) AS orders
FROM star GROUP BY 1
"""

DATA_FRESHNESS_SQL = f"""{WITH_STAR}
SELECT max(sale_date) AS last_sale_date,
       'Last refresh: ' || strftime(max(sale_date), '%d %b %Y') AS label
FROM star
"""

FILTER_OPTIONS_SQL = f"""{WITH_STAR}
SELECT min(sale_date) AS min_date, max(sale_date) AS max_date,
       list_sort(list(DISTINCT store_name)) AS stores,
       list_sort(list(DISTINCT category)) AS categories
FROM star
"""

SALE_DATE_PARTS_SQL = f"""WITH {LINES}
SELECT transaction_id, CAST(sold_at AS DATE) AS sale_date, hour(sold_at)::INT AS hour,
       dayname(sold_at) AS weekday
FROM lines
"""

CALENDAR_SQL = f"""WITH {LINES},
span AS (SELECT make_date(year(min(sold_at)), 1, 1) AS a, make_date(year(max(sold_at)), 12, 31) AS b FROM lines),
days AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS date FROM span)
SELECT date, year(date)::INT AS year, quarter(date)::INT AS quarter, 'Q' || quarter(date) AS quarter_label,
       month(date)::INT AS month_no, monthname(date) AS month_name, day(date)::INT AS day,
       strftime(date, '%Y-%m') AS year_month
FROM days
"""

REVENUE_MOVING_AVERAGE_SQL = f"""{WITH_STAR},
daily AS (SELECT sale_date, sum(amount) AS revenue FROM star GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS DATE) AS sale_date FROM daily),
filled AS (SELECT d.sale_date, coalesce(x.revenue, 0)::DECIMAL(28,2) AS revenue
           FROM days d LEFT JOIN daily x ON x.sale_date = d.sale_date)
SELECT sale_date, revenue,
       CASE WHEN row_number() OVER (ORDER BY sale_date) >= 7
            THEN avg(revenue::DOUBLE) OVER (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS ma7
FROM filled
"""

REVENUE_MOM_SQL = f"""{WITH_STAR},
monthly AS (SELECT date_trunc('month', sale_date) AS m, sum(amount) AS revenue FROM star GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM monthly),
filled AS (SELECT s.m, x.revenue FROM spine s LEFT JOIN monthly x ON x.m = s.m)
SELECT strftime(m, '%Y-%m') AS year_month, revenue,
       (coalesce(revenue, 0) - lag(revenue) OVER (ORDER BY m))::DECIMAL(28,2) AS mom
FROM filled
"""

TOP_PRODUCTS_BY_PROFIT_SQL = f"""{WITH_STAR},
p AS (SELECT product_name, sum(amount) AS revenue, sum(profit) AS profit, sum(quantity) AS units,
             CASE WHEN sum(amount) = 0 THEN NULL ELSE sum(profit)::DOUBLE / sum(amount)::DOUBLE END AS margin
      FROM star WHERE product_name IS NOT NULL GROUP BY 1)
SELECT row_number() OVER (ORDER BY profit DESC, product_name)::INT AS rank, product_name, revenue, profit, units, margin
FROM p ORDER BY profit DESC, product_name LIMIT 10
"""

TOP_CUSTOMERS_SQL = f"""{WITH_STAR},
c AS (SELECT customer_id, sum(amount) AS spend, count(DISTINCT order_id) AS orders
      FROM star WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT row_number() OVER (ORDER BY spend DESC, customer_id)::INT AS rank, customer_id, spend, orders
FROM c ORDER BY spend DESC, customer_id LIMIT 10
"""

BULK_CATEGORIES_SQL = f"""{WITH_STAR},
c AS (SELECT category, avg(quantity::DOUBLE) AS avg_quantity, count(*) AS lines FROM star GROUP BY 1)
SELECT row_number() OVER (ORDER BY avg_quantity DESC, category)::INT AS rank, category, avg_quantity, lines
FROM c ORDER BY avg_quantity DESC, category LIMIT 10
"""

TOP_BRANDS_BY_REVENUE_SQL = f"""{WITH_STAR},
b AS (SELECT brand, sum(amount) AS revenue FROM star WHERE brand IS NOT NULL GROUP BY 1)
SELECT row_number() OVER (ORDER BY revenue DESC, brand)::INT AS rank, brand, revenue
FROM b ORDER BY revenue DESC, brand LIMIT 12
"""

BRAND_CATEGORY_TREEMAP_SQL = f"""{WITH_STAR},
top AS (SELECT brand FROM star WHERE brand IS NOT NULL GROUP BY 1 ORDER BY sum(amount) DESC, brand LIMIT 5)
SELECT category_group, {short_brand_of('brand')} AS short_brand, sum(amount) AS revenue
FROM star WHERE brand IN (SELECT brand FROM top) GROUP BY 1, 2
"""

BRAND_RANK_BY_MONTH_SQL = f"""{WITH_STAR},
g AS (SELECT strftime(sold_at, '%Y-%m') AS year_month, {short_brand_of('brand')} AS short_brand,
             sum(amount) AS revenue FROM star GROUP BY 1, 2)
SELECT year_month, short_brand, revenue,
       rank() OVER (PARTITION BY year_month ORDER BY revenue DESC)::INT AS rank
FROM g
"""

CUSTOMER_PARETO_SQL = f"""{WITH_STAR},
c AS (SELECT customer_id, sum(amount) AS spend FROM star WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT customer_id, row_number() OVER w AS position, spend,
       sum(spend) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE
         / sum(spend) OVER ()::DOUBLE AS cum_share,
       row_number() OVER w / count(*) OVER ()::DOUBLE AS customer_share
FROM c WINDOW w AS (ORDER BY spend DESC, customer_id)
"""

REVENUE_DECOMPOSITION_SQL = f"""{WITH_STAR}
SELECT (4 - bit_count(grouping(store_type, store_region, category_group, brand)::INT))::INT AS level,
       store_type, store_region, category_group, brand,
       sum(amount) AS revenue, sum(cost) AS cost, sum(profit) AS profit,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       sum(quantity)::DOUBLE / count(DISTINCT order_id) AS units_per_order
FROM star GROUP BY ROLLUP (store_type, store_region, category_group, brand)
"""

SALES_VELOCITY_SQL = f"""{WITH_STAR},
span AS (SELECT date_diff('day', make_date(year(min(sold_at)), 1, 1), make_date(year(max(sold_at)), 12, 31)) + 1 AS days FROM star)
SELECT sku, sum(quantity) AS units, sum(quantity)::DOUBLE / (SELECT days FROM span) AS velocity
FROM star GROUP BY 1
"""

REVENUE_BY_JOIN_MONTH_SQL = f"""{WITH_STAR_CUST}
SELECT CAST(date_trunc('month', c.join_date) AS DATE) AS join_month, sum(amount) AS revenue,
       count(DISTINCT s.customer_id) AS customers
FROM star s LEFT JOIN cust c ON c.customer_id = s.customer_id GROUP BY 1
"""

SLICE_FACTS_SQL = f"""{WITH_STAR_CUST},
stock AS (SELECT DISTINCT * FROM stock_snapshots),
stock_known AS (SELECT * FROM stock WHERE store_id IN (SELECT store_id FROM stores)
                AND sku IN (SELECT sku FROM catalog_scrape WHERE sku IS NOT NULL))
SELECT 'sales' AS fact, count(*) AS rows, sum(amount)::DECIMAL(28,2) AS total
FROM star s JOIN cust c ON c.customer_id = s.customer_id
WHERE s.store_type = 'Physical' AND c.region = 'London'
UNION ALL
SELECT 'inventory', count(*), sum(stock_on_hand)::DECIMAL(28,2)
FROM stock_known WHERE store_id IN (SELECT store_id FROM stores WHERE type = 'Physical')
"""

PRICE_QUANTITY_FIT_SQL = f"""{WITH_STAR}
SELECT count(*) AS n, regr_slope(quantity::DOUBLE, unit_price::DOUBLE) AS slope,
       regr_intercept(quantity::DOUBLE, unit_price::DOUBLE) AS intercept
FROM star
"""

DEMAND_FORECAST_SQL = f"""{WITH_STAR},
b AS (SELECT min(sale_date) AS d0, max(sale_date) AS d1 FROM star),
days AS (SELECT CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS d FROM b),
cats AS (SELECT DISTINCT category FROM star),
daily AS (SELECT category, sale_date, sum(amount)::DOUBLE AS y FROM star GROUP BY 1, 2),
grid AS (SELECT c.category, d.d, date_diff('day', (SELECT d0 FROM b), d.d)::DOUBLE AS t,
                coalesce(x.y, 0) AS y
         FROM cats c CROSS JOIN days d LEFT JOIN daily x ON x.category = c.category AND x.sale_date = d.d),
fit AS (SELECT category, regr_slope(y, t) AS slope, regr_intercept(y, t) AS icpt FROM grid GROUP BY 1),
ahead AS (SELECT unnest(generate_series(1, 30)) AS h)
SELECT category, CAST((SELECT d1 FROM b) + h * INTERVAL 1 DAY AS DATE) AS forecast_date,
       icpt + coalesce(slope, 0) * (date_diff('day', (SELECT d0 FROM b), (SELECT d1 FROM b)) + h) AS forecast
FROM fit CROSS JOIN ahead
"""

ORDER_LINES_LOAD_SQL = f"""WITH {LINES}
SELECT transaction_id, order_id, sold_at, CAST(sold_at AS DATE) AS sale_date, store_id, customer_id,
       sku, quantity,
       round(list_price * (1 - discount), 2) AS unit_price,
       round(round(list_price * (1 - discount), 2) * quantity, 2) AS total_amount,
       round(list_price * (1 - margin), 2) AS unit_cost,
       round(round(list_price * (1 - margin), 2) * quantity, 2) AS total_cost,
       round(round(list_price * (1 - discount), 2) * quantity, 2)
         - round(round(list_price * (1 - margin), 2) * quantity, 2) AS profit,
       payment_method
FROM lines
"""

MERGED_LINES_SQL = f"""WITH {LINES}
SELECT transaction_id, order_id, sold_at, store_id, customer_id, sku, quantity,
       round(round(list_price * (1 - discount), 2) * quantity, 2) AS total_amount,
       round(round(list_price * (1 - discount), 2) * quantity, 2)
         - round(round(list_price * (1 - margin), 2) * quantity, 2) AS profit,
       loaded_at
FROM lines
"""

SHOPPERS_UPSERT_SQL = f"""WITH {CUSTOMERS}
SELECT customer_id, gender, age, region, join_date, loyalty_score, updated_at FROM cust
"""

STOCK_SNAPSHOTS_LOAD_SQL = """
SELECT DISTINCT snapshot_date, store_id, sku, stock_on_hand, reorder_point, last_restock_date
FROM stock_snapshots
"""

STREAM_DAILY_REVENUE_SQL = """
WITH ok AS (SELECT * FROM order_lines WHERE loaded_at - sold_at <= INTERVAL 7 DAY),
l AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) AS rn FROM ok)
      WHERE rn = 1)
SELECT CAST(sold_at AS DATE) AS sale_date,
       sum(round(round(list_price * (1 - discount), 2) * quantity, 2))::DECIMAL(28,2) AS revenue,
       count(*) AS lines
FROM l GROUP BY 1
"""

STREAM_STORE_HOURLY_ORDERS_SQL = """
SELECT store_id, date_trunc('hour', sold_at) AS window_start,
       count(DISTINCT order_id) AS orders, count(DISTINCT transaction_id) AS lines
FROM order_lines WHERE loaded_at - sold_at <= INTERVAL 7 DAY
GROUP BY 1, 2
"""

STREAM_LOW_STOCK_ALERTS_SQL = """
SELECT snapshot_date, store_id, sku, stock_on_hand, reorder_point
FROM (SELECT DISTINCT * FROM stock_snapshots)
WHERE stock_on_hand <= reorder_point AND store_id IN (SELECT store_id FROM stores)
"""

REVENUE_TREND_BY_CATEGORY_SQL = f"""{WITH_STAR}
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, category,
       sum(amount) AS revenue, sum(profit) AS profit
FROM star GROUP BY 1, 2
"""

BRAND_PARENT_ROLLUP_SQL = f"""{WITH_STAR},
r AS (SELECT brand, sum(amount)::DECIMAL(28,2) AS revenue FROM star WHERE brand IS NOT NULL GROUP BY 1),
p AS (SELECT r.brand, coalesce(f.parent_name, r.brand) AS parent, r.revenue
      FROM r LEFT JOIN brand_families f ON f.brand_name = r.brand),
fam AS (SELECT parent, sum(revenue) AS family FROM p GROUP BY 1),
top AS (SELECT parent, family FROM fam ORDER BY family DESC, parent LIMIT 1)
SELECT p.brand, p.parent, p.revenue,
       CASE WHEN p.parent = top.parent THEN top.family ELSE p.revenue END::DECIMAL(28,2) AS reported
FROM p, top
"""

BASKET_AFFINITY_SQL = f"""{WITH_STAR},
b AS (SELECT DISTINCT order_id, sku FROM star),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
single AS (SELECT sku, count(*) AS n_a FROM b GROUP BY 1),
pairs AS (SELECT x.sku AS sku_a, y.sku AS sku_b, count(*) AS orders_ab
          FROM b x JOIN b y ON x.order_id = y.order_id AND x.sku <> y.sku GROUP BY 1, 2
          HAVING count(*) >= 5)
SELECT sku_a, sku_b, orders_ab, orders_ab / n AS support, orders_ab / sa.n_a AS confidence,
       orders_ab * n / (sa.n_a * sb.n_a) AS lift
FROM pairs JOIN single sa ON sa.sku = sku_a JOIN single sb ON sb.sku = sku_b, n
"""

PRODUCT_PRICE_MARGIN_SQL = f"""{WITH_STAR},
allp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY coalesce(sku, CAST(id_raw AS VARCHAR)) ORDER BY id_raw) AS rn
    FROM catalog_scrape) WHERE rn = 1),
pp AS (SELECT coalesce(sku, CAST(id_raw AS VARCHAR)) AS sku,
              CASE WHEN regexp_matches(regexp_replace(price, '[^0-9.]', '', 'g'), '^([0-9]+\\.?[0-9]*|\\.[0-9]+)$')
                   THEN TRY_CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DECIMAL(18,2)) END AS price
       FROM allp),
e AS (SELECT quantile_cont(price, 0.33) AS q33, quantile_cont(price, 0.66) AS q66 FROM pp WHERE price IS NOT NULL),
g AS (SELECT sku, sum(amount) AS revenue, sum(unit_price)::DECIMAL(28,2) AS sum_unit_price,
             avg(unit_price::DOUBLE) AS avg_unit_price, sum(profit)::DOUBLE / sum(amount)::DOUBLE AS margin
      FROM star GROUP BY 1)
SELECT row_number() OVER (ORDER BY revenue DESC, g.sku)::INT AS rank, g.sku,
       CASE WHEN pp.price IS NULL THEN NULL WHEN pp.price <= q33 THEN 'Low' WHEN pp.price <= q66 THEN 'Mid'
            ELSE 'High' END AS price_bucket,
       revenue, sum_unit_price, avg_unit_price, margin
FROM g LEFT JOIN pp ON pp.sku = g.sku, e
ORDER BY revenue DESC, g.sku LIMIT 200
"""

CATEGORY_GROUP_PERFORMANCE_SQL = f"""{WITH_STAR}
SELECT category_group, sum(amount) AS revenue, sum(profit) AS profit,
       count(DISTINCT order_id) AS orders, avg(unit_price::DOUBLE) AS avg_unit_price
FROM star GROUP BY 1
"""

CATEGORY_GROUP_MONTH_MARGIN_SQL = f"""{WITH_STAR},
groups AS (SELECT DISTINCT category_group FROM star),
months AS (SELECT DISTINCT strftime(sold_at, '%Y-%m') AS year_month FROM star),
cells AS (SELECT category_group, strftime(sold_at, '%Y-%m') AS year_month,
                 sum(profit)::DOUBLE / nullif(sum(amount), 0)::DOUBLE AS margin
          FROM star GROUP BY 1, 2)
SELECT g.category_group, m.year_month, c.margin
FROM groups g CROSS JOIN months m
LEFT JOIN cells c ON c.category_group = g.category_group AND c.year_month = m.year_month
"""

# Image lists here are printed lists of quoted addresses, so counting the
# quoted strings counts the elements.
CORRELATION_MATRIX_SQL = f"""{WITH_STAR},
x AS (SELECT unit_price::DOUBLE AS unit_price, quantity::DOUBLE AS quantity,
             discount::DOUBLE AS discount,
             coalesce(len(regexp_extract_all(images, '''[^'']*''')), 0)::DOUBLE AS num_images
      FROM star),
cols AS (SELECT unnest(['unit_price', 'quantity', 'discount', 'num_images']) AS c),
pairs AS (SELECT a.c AS col_a, b.c AS col_b FROM cols a CROSS JOIN cols b),
stats AS (
  SELECT 'unit_price' AS c, stddev_samp(unit_price) AS sd FROM x UNION ALL
  SELECT 'quantity', stddev_samp(quantity) FROM x UNION ALL
  SELECT 'discount', stddev_samp(discount) FROM x UNION ALL
  SELECT 'num_images', stddev_samp(num_images) FROM x)
SELECT p.col_a, p.col_b,
  CASE WHEN sa.sd > 0 AND sb.sd > 0 THEN
    CASE WHEN p.col_a = p.col_b THEN 1.0 ELSE
      greatest(-1.0, least(1.0, (
        CASE p.col_a || '|' || p.col_b
          WHEN 'unit_price|quantity' THEN (SELECT covar_samp(unit_price, quantity) FROM x)
          WHEN 'quantity|unit_price' THEN (SELECT covar_samp(unit_price, quantity) FROM x)
          WHEN 'unit_price|discount' THEN (SELECT covar_samp(unit_price, discount) FROM x)
          WHEN 'discount|unit_price' THEN (SELECT covar_samp(unit_price, discount) FROM x)
          WHEN 'unit_price|num_images' THEN (SELECT covar_samp(unit_price, num_images) FROM x)
          WHEN 'num_images|unit_price' THEN (SELECT covar_samp(unit_price, num_images) FROM x)
          WHEN 'quantity|discount' THEN (SELECT covar_samp(quantity, discount) FROM x)
          WHEN 'discount|quantity' THEN (SELECT covar_samp(quantity, discount) FROM x)
          WHEN 'quantity|num_images' THEN (SELECT covar_samp(quantity, num_images) FROM x)
          WHEN 'num_images|quantity' THEN (SELECT covar_samp(quantity, num_images) FROM x)
          WHEN 'discount|num_images' THEN (SELECT covar_samp(discount, num_images) FROM x)
          ELSE (SELECT covar_samp(discount, num_images) FROM x) END) / (sa.sd * sb.sd)))
    END END AS r
FROM pairs p JOIN stats sa ON sa.c = p.col_a JOIN stats sb ON sb.c = p.col_b
"""

REVENUE_TREND_WEEKLY_SQL = f"""{WITH_STAR}
SELECT date_trunc('week', sale_date)::DATE AS week_start, sum(amount) AS revenue, sum(profit) AS profit
FROM star GROUP BY 1
"""

SALES_KPIS_BY_STORE_SQL = f"""{WITH_STAR}
SELECT CASE WHEN grouping(store_id) = 0 THEN 'store' ELSE 'type' END AS level, store_type, store_id, store_name,
       sum(amount) AS revenue, sum(profit) AS profit, sum(profit)::DOUBLE / nullif(sum(amount), 0) AS margin,
       count(DISTINCT order_id) AS orders, count(*) AS lines, sum(quantity) AS units,
       sum(amount)::DOUBLE / count(DISTINCT order_id) AS aov,
       count(*)::DOUBLE / count(DISTINCT order_id) AS lines_per_order,
       sum(quantity)::DOUBLE / count(DISTINCT order_id) AS units_per_order, avg(unit_price::DOUBLE) AS avg_unit_price
FROM star GROUP BY GROUPING SETS ((store_type), (store_type, store_id, store_name))
"""
