"""Reference SQL (DuckDB dialect) for customer scoring."""

from hemline.plans.sales_sql import WITH_STAR, category_group_of

RFM = f"""{WITH_STAR},
per AS (SELECT customer_id, max(sale_date) AS last, count(DISTINCT order_id) AS Frequency,
               sum(amount)::DECIMAL(28,2) AS Monetary
        FROM star WHERE customer_id IS NOT NULL GROUP BY 1),
rfm AS (SELECT customer_id, date_diff('day', last, (SELECT max(sale_date) + 1 FROM star))::INT AS Recency,
               Frequency, Monetary FROM per),
e AS (SELECT quantile_cont(Recency, [0.2, 0.4, 0.6, 0.8]) AS re,
             quantile_cont(Monetary, [0.2, 0.4, 0.6, 0.8]) AS me, count(*) AS n FROM rfm),
scored AS (
  SELECT customer_id, Recency, Frequency, Monetary,
         6 - (1 + (Recency > re[1])::INT + (Recency > re[2])::INT + (Recency > re[3])::INT + (Recency > re[4])::INT) AS r,
         CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (row_number() OVER (ORDER BY Frequency, customer_id) - 1) + n - 2) // (n - 1)) END AS f,
         1 + (Monetary > me[1])::INT + (Monetary > me[2])::INT + (Monetary > me[3])::INT + (Monetary > me[4])::INT AS m
  FROM rfm, e),
seg AS (
  SELECT customer_id, Recency, Frequency, Monetary, r::VARCHAR || f::VARCHAR || m::VARCHAR AS RFM_Segment,
    CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions'
         WHEN r >= 3 AND f >= 4 AND m >= 3 THEN 'Loyal Customers'
         WHEN r >= 4 AND f BETWEEN 2 AND 3 THEN 'Potential Loyalists'
         WHEN r >= 4 AND f = 1 THEN 'New Customers'
         WHEN r = 3 AND f <= 2 THEN 'Promising'
         WHEN (r = 3 AND f = 3) OR (r BETWEEN 2 AND 3 AND m >= 3) THEN 'Need Attention'
         WHEN r <= 2 AND (f >= 3 OR m >= 4) THEN 'At Risk'
         WHEN r = 1 AND f = 1 AND m <= 2 THEN 'Lost'
         WHEN r <= 2 AND f <= 2 AND m <= 3 THEN 'Hibernating'
         ELSE 'Others' END AS Customer_Segment
  FROM scored)"""

RFM_SEGMENTATION_SQL = f"""{RFM}
SELECT * FROM seg
"""

SEGMENT_DISTRIBUTION_SQL = f"""{RFM}
SELECT Customer_Segment, count(*) AS customers FROM seg GROUP BY 1
"""

SEGMENT_CATEGORY_MATRIX_SQL = f"""{RFM}
SELECT seg.Customer_Segment AS segment, {category_group_of('star.category')} AS category_group,
       sum(amount)::DECIMAL(28,2) AS revenue, count(DISTINCT order_id) AS orders,
       sum(amount)::DOUBLE / count(DISTINCT order_id) AS aov
FROM star JOIN seg ON seg.customer_id = star.customer_id GROUP BY 1, 2
"""

RECENCY_TIERS_SQL = f"""{WITH_STAR},
per AS (SELECT customer_id, max(sale_date) AS last FROM star WHERE customer_id IS NOT NULL GROUP BY 1),
rfm AS (SELECT customer_id, date_diff('day', last, (SELECT max(sale_date) + 1 FROM star))::INT AS recency FROM per),
e AS (SELECT quantile_cont(recency, [1/3, 2/3]) AS q FROM rfm)
SELECT customer_id, recency,
       CASE 1 + (recency > q[1])::INT + (recency > q[2])::INT WHEN 1 THEN 'High' WHEN 2 THEN 'Mid' ELSE 'Low' END AS tier
FROM rfm, e
"""

SEGMENT_VALUE_SHARES_SQL = f"""{RFM}
SELECT Customer_Segment, count(*) AS customers, sum(Monetary) AS revenue,
       count(*)::DOUBLE / sum(count(*)) OVER () AS customer_share,
       sum(Monetary)::DOUBLE / nullif(sum(sum(Monetary)) OVER (), 0) AS revenue_share
FROM seg GROUP BY 1
"""

# The scoring stated twice: over the sales before 2025, and over all of them.
SEGMENT_MIGRATION_SQL = f"""
WITH old AS ({RFM.replace("WHERE p.category IS NOT NULL", "WHERE p.category IS NOT NULL AND l.sold_at < DATE '2025-01-01'")}
SELECT customer_id, Customer_Segment AS from_segment FROM seg),
new AS ({RFM} SELECT customer_id, Customer_Segment AS to_segment FROM seg)
SELECT from_segment, to_segment, count(*) AS customers,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY from_segment) AS from_share
FROM new LEFT JOIN old USING (customer_id) GROUP BY 1, 2
"""
