"""Reference SQL (DuckDB dialect) for the catalog build."""

from hemline.plans.sales_sql import WS_BODY, brand_of, category_group_of, short_brand_of

PRICE = ("(CASE WHEN regexp_matches(regexp_replace(price, '[^0-9.]', '', 'g'), "
         "'^([0-9]+\\.?[0-9]*|\\.[0-9]+)$') "
         "THEN TRY_CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DECIMAL(18,2)) END)")

PRODUCTS_ALL = """
products AS (
  SELECT *, row_number() OVER (ORDER BY id_raw) AS product_id FROM (
    SELECT * EXCLUDE (rn) FROM (
      SELECT * EXCLUDE (sku), coalesce(sku, CAST(id_raw AS VARCHAR)) AS sku,
             row_number() OVER (PARTITION BY coalesce(sku, CAST(id_raw AS VARCHAR)) ORDER BY id_raw) AS rn
      FROM catalog_scrape) WHERE rn = 1)
)"""

CATALOG_INGEST_SQL = """
SELECT id_raw, url, name, size, category, price, color, sku, description, images FROM catalog_scrape
"""

DEDUPE_PRODUCTS_SQL = f"""WITH {PRODUCTS_ALL}
SELECT product_id, sku, id_raw, name, category, price FROM products
"""

BUILD_DIMENSION_SQL = """
SELECT row_number() OVER (ORDER BY first) AS category_id, category AS category_name
FROM (SELECT category, min(id_raw) AS first FROM catalog_scrape WHERE category IS NOT NULL GROUP BY 1)
"""

CLEAN_PRICES_SQL = f"""
SELECT id_raw, {PRICE} AS price FROM catalog_scrape
"""

NEUTRAL_COLOR_FLAG_SQL = """
SELECT id_raw, coalesce(regexp_matches(lower(color), 'black|white|grey|beige'), false) AS has_neutral_color
FROM catalog_scrape
"""

CATEGORY_GROUPS_SQL = f"""
SELECT DISTINCT category, {category_group_of('category')} AS category_group
FROM catalog_scrape WHERE category IS NOT NULL
"""

SIZE_LABELS = f"""
labels AS (
  SELECT id_raw, regexp_replace(unnest(string_split(size, ',')), '^[{WS_BODY}]+|[{WS_BODY}]+$', '', 'g') AS size_label
  FROM catalog_scrape WHERE size IS NOT NULL
),
dim AS (SELECT size_label, row_number() OVER (ORDER BY size_label COLLATE "C") AS size_id
        FROM (SELECT DISTINCT size_label FROM labels))"""

SIZE_DIMENSION_SQL = f"""WITH {SIZE_LABELS}
SELECT size_label, size_id,
       CASE WHEN contains(size_label, 'UK') THEN 'UK' WHEN contains(size_label, 'US') THEN 'US'
            WHEN contains(size_label, 'EU') THEN 'EU' ELSE 'Other' END AS region,
       TRY_CAST(nullif(regexp_extract(size_label, '([0-9]+)', 1), '') AS DOUBLE) AS size_numeric
FROM dim
"""

PRODUCT_SIZE_BRIDGE_SQL = f"""WITH {PRODUCTS_ALL}, {SIZE_LABELS}
SELECT DISTINCT p.product_id, d.size_id
FROM products p JOIN labels l ON l.id_raw = p.id_raw JOIN dim d ON d.size_label = l.size_label
"""

CATALOG_STAR_SQL = f"""WITH {PRODUCTS_ALL}
SELECT product_id, sku, {PRICE} AS price, category, {brand_of('name')} AS brand
FROM products WHERE {PRICE} IS NOT NULL AND category IS NOT NULL
"""

PRICED = f"""WITH {PRODUCTS_ALL},
priced AS (SELECT product_id, {PRICE} AS price FROM products),
edges AS (SELECT quantile_cont(price, 0.33) AS q33, quantile_cont(price, 0.66) AS q66
          FROM priced WHERE price IS NOT NULL),
bucketed AS (SELECT product_id, price,
                    CASE WHEN price IS NULL THEN NULL WHEN price <= q33 THEN 'Low'
                         WHEN price <= q66 THEN 'Mid' ELSE 'High' END AS price_bucket
             FROM priced, edges)"""

PRICE_BUCKETS_SQL = f"""{PRICED}
SELECT product_id, price, price_bucket FROM bucketed
"""

PRICE_BUCKET_SHARE_SQL = f"""{PRICED}
SELECT price_bucket, count(*) AS products, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM bucketed GROUP BY 1
"""

TOP_BY_PRODUCT_COUNT_SQL = f"""WITH {PRODUCTS_ALL},
b AS (SELECT {brand_of('name')} AS brand FROM products),
c AS (SELECT brand, count(*) AS products FROM b WHERE brand IS NOT NULL GROUP BY 1)
SELECT row_number() OVER (ORDER BY products DESC, brand)::INT AS rank, brand, products
FROM c ORDER BY products DESC, brand LIMIT 20
"""

BRAND_SHORT_NAME_SQL = f"""WITH {PRODUCTS_ALL},
b AS (SELECT DISTINCT {brand_of('name')} AS brand FROM products)
SELECT brand, {short_brand_of('brand')} AS short_brand FROM b WHERE brand IS NOT NULL
"""

NORMALIZED = f"""WITH {PRODUCTS_ALL},
raw AS (SELECT DISTINCT {brand_of('name')} AS brand FROM products),
norm AS (SELECT brand,
           regexp_replace(
             regexp_replace(
               regexp_replace(lower(brand), '^[{WS_BODY}]+|[{WS_BODY}]+$', '', 'g'),
               '[^a-z0-9{WS_BODY}]', '', 'g'),
             '[{WS_BODY}]+', ' ', 'g') AS brand_normalized
         FROM raw WHERE brand IS NOT NULL)"""

NORMALIZE_BRANDS_SQL = f"""{NORMALIZED}
SELECT brand AS brand_name, brand_normalized FROM norm
"""

BRAND_COLLISIONS_SQL = f"""{NORMALIZED}
SELECT brand_normalized, list_sort(list(brand)) AS spellings, count(*) AS count
FROM norm GROUP BY 1 HAVING count(*) >= 2
"""

PREMIUM_BRAND_FLAG_SQL = f"""WITH {PRODUCTS_ALL},
b AS (SELECT {brand_of('name')} AS brand, {PRICE} AS price FROM products),
a AS (SELECT brand, avg(price::DOUBLE) AS avg_price FROM b
      WHERE brand IS NOT NULL AND price IS NOT NULL GROUP BY 1)
SELECT brand, avg_price, avg_price >= (SELECT quantile_cont(avg_price, 0.75) FROM a) AS is_premium_brand
FROM a
"""

CATALOG_KPIS_SQL = f"""WITH {PRODUCTS_ALL},
p AS (SELECT product_id, size, {PRICE} AS price FROM products),
pairs AS (SELECT DISTINCT product_id,
                 regexp_replace(unnest(string_split(size, ',')), '^[{WS_BODY}]+|[{WS_BODY}]+$', '', 'g') AS l
          FROM p WHERE size IS NOT NULL)
SELECT count(*) AS products,
       CASE WHEN count(*) = 0 THEN 'No Products' ELSE format('{{:,}}', count(*)) END AS products_label,
       avg(price::DOUBLE) AS avg_price, min(price) AS min_price, max(price) AS max_price,
       count(*) FILTER (WHERE size IS NOT NULL) AS products_with_sizes,
       (SELECT count(*) FROM pairs) AS size_rows
FROM p
"""

BRAND_EXPORT_CSV_SQL = f"""WITH {PRODUCTS_ALL},
b AS (SELECT {brand_of('name')} AS brand, id_raw FROM products)
SELECT row_number() OVER (ORDER BY min(id_raw)) AS brand_id, brand AS brand_name
FROM b WHERE brand IS NOT NULL GROUP BY brand
"""

EXTRACT_BRANDS_SQL = f"""WITH {PRODUCTS_ALL}
SELECT product_id, {brand_of('name')} AS brand FROM products
"""

PRICES = f"""WITH {PRODUCTS_ALL},
prices AS (SELECT category, {PRICE} AS price FROM products
           WHERE category IS NOT NULL AND {PRICE} IS NOT NULL)"""

PRICE_HISTOGRAM_SQL = f"""{PRICES},
c AS (SELECT (price * 100)::BIGINT AS cents FROM prices),
b AS (SELECT min(cents) AS lo, max(cents) AS hi FROM c),
k AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least((cents - lo) * 30 // (hi - lo) + 1, 30) END AS bin
      FROM c, b),
bins AS (SELECT unnest(range(1, 31)) AS bin)
SELECT bins.bin::INT AS bin, lo / 100.0 + (bins.bin - 1) * ((hi - lo) / 100.0 / 30) AS lower,
       lo / 100.0 + bins.bin * ((hi - lo) / 100.0 / 30) AS upper,
       (SELECT count(*) FROM k WHERE k.bin = bins.bin) AS products
FROM bins, b
"""

PRICE_DENSITY_SQL = f"""{PRICES},
s AS (SELECT count(*) AS n, stddev_samp(price::DOUBLE) AS sd, min(price::DOUBLE) AS lo,
             max(price::DOUBLE) AS hi FROM prices),
h AS (SELECT n, sd * pow(n, -0.2) AS h, lo, hi FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT unnest(range(0, 200)) AS point),
grid AS (SELECT point, lo - 3 * h + point * ((hi + 3 * h) - (lo - 3 * h)) / 199 AS x, h, n FROM g, h)
SELECT point::INT AS point, x,
       sum(exp(-pow((x - price::DOUBLE) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM grid, prices GROUP BY point, x, h, n
"""

PRICE_BOX_STATS_SQL = f"""{PRICES},
under AS (SELECT category, price::DOUBLE AS x FROM prices WHERE price < 300),
top AS (SELECT category, count(*) AS products FROM under GROUP BY 1
        ORDER BY products DESC, category LIMIT 10),
q AS (SELECT category, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM under WHERE category IN (SELECT category FROM top)
      GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.category, top.products, q1, median, q3,
       min(x) FILTER (WHERE x >= lo) AS whisker_low, max(x) FILTER (WHERE x <= hi) AS whisker_high,
       count(*) FILTER (WHERE x < lo OR x > hi) AS outliers
FROM f JOIN top USING (category) JOIN under USING (category)
GROUP BY f.category, top.products, q1, median, q3
"""

CATALOG_KPIS_BY_CATEGORY_SQL = f"""WITH {PRODUCTS_ALL},
p AS (SELECT category, {PRICE} AS price, size,
             len(list_distinct([regexp_replace(x, '^[{WS_BODY}]+|[{WS_BODY}]+$', '', 'g')
                                FOR x IN string_split(size, ',')])) AS labels FROM products),
e AS (SELECT quantile_cont(price::DOUBLE, 0.33) AS q33, quantile_cont(price::DOUBLE, 0.66) AS q66 FROM p),
b AS (SELECT p.*, CASE WHEN price <= q33 THEN 'Low' WHEN price <= q66 THEN 'Mid' WHEN price > q66 THEN 'High' END
             AS price_bucket FROM p, e),
g AS (SELECT CASE WHEN grouping(price_bucket) = 1 THEN 'category' WHEN grouping(category) = 1 THEN 'bucket'
             ELSE 'pair' END AS level, category, price_bucket, count(*) AS products,
             format('{{:,}}', count(*)) AS products_label, avg(price::DOUBLE) AS avg_price,
             min(price) AS min_price, max(price) AS max_price, count(size) AS products_with_sizes,
             coalesce(sum(labels), 0) AS size_rows
      FROM b GROUP BY GROUPING SETS ((category), (price_bucket), (category, price_bucket)))
SELECT *, products::DOUBLE / sum(products) OVER (PARTITION BY level, category) AS bucket_share FROM g
"""

PRICE_HISTOGRAM_UNDER_500_SQL = f"""WITH {PRODUCTS_ALL},
c AS (SELECT ({PRICE} * 100)::BIGINT AS cents FROM products WHERE {PRICE} < 500),
b AS (SELECT min(cents) AS lo, max(cents) AS hi FROM c),
k AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least((cents - lo) * 50 // (hi - lo) + 1, 50) END AS bin FROM c, b),
bins AS (SELECT unnest(range(1, 51)) AS bin)
SELECT bins.bin::INT AS bin, lo / 100.0 + (bins.bin - 1) * ((hi - lo) / 100.0 / 50) AS lower,
       lo / 100.0 + bins.bin * ((hi - lo) / 100.0 / 50) AS upper,
       (SELECT count(*) FROM k WHERE k.bin = bins.bin) AS products
FROM bins, b WHERE lo IS NOT NULL
"""
