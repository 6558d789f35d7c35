-- One row per known customer: ten profile, seventeen purchase and five return features.
WITH customers AS (
    SELECT DISTINCT * FROM shoppers WHERE customer_id IS NOT NULL
),
profile AS (
    SELECT
        customer_id,
        churn_label,
        CASE WHEN premier = 1 THEN 1 ELSE 0 END AS premier_1,
        CASE WHEN premier = 2 THEN 1 ELSE 0 END AS premier_2,
        CASE WHEN premier = 3 THEN 1 ELSE 0 END AS premier_3,
        CASE WHEN premier = 4 THEN 1 ELSE 0 END AS premier_4,
        CASE WHEN premier = 5 THEN 1 ELSE 0 END AS premier_5,
        CASE WHEN premier = 6 THEN 1 ELSE 0 END AS premier_6,
        CAST(2017 - year_of_birth AS INTEGER) AS age,
        CASE WHEN gender = 'M' THEN 1 ELSE 0 END AS male,
        CASE WHEN gender = 'F' THEN 1 ELSE 0 END AS female,
        CAST(floor((epoch_us(TIMESTAMP '2017-01-01 00:00:00') - epoch_us(
            CASE WHEN regexp_matches(trim(date_created), '^\d{4}-\d{2}-\d{2}$')
                   OR regexp_matches(trim(date_created), '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?Z?$')
                 THEN TRY_CAST(regexp_replace(replace(trim(date_created), 'T', ' '), 'Z$', '') AS TIMESTAMP)
            END)) / 86400000000.0) AS INTEGER) AS tenure_days
    FROM customers
),
receipts AS (
    SELECT customer_id, receipt_id, sum(price) AS spend, sum(item_qty) AS items
    FROM receipt_lines
    WHERE customer_id IS NOT NULL AND receipt_id IS NOT NULL
    GROUP BY customer_id, receipt_id
),
receipt_stats AS (
    SELECT customer_id,
           min(spend) AS min_order, avg(spend) AS mean_order, max(spend) AS max_order,
           CAST(count(spend) AS BIGINT) AS count_orders,
           CAST(min(items) AS BIGINT) AS min_item_qty, avg(items) AS mean_item_qty,
           CAST(max(items) AS BIGINT) AS max_item_qty
    FROM receipts GROUP BY customer_id
),
line_stats AS (
    SELECT customer_id,
           sum(price) AS sum_orders,
           CAST(sum(item_qty) AS BIGINT) AS sum_item_qty,
           CAST(count(*) FILTER (WHERE division_id = 4) AS BIGINT) AS division_id_4,
           CAST(count(*) FILTER (WHERE division_id = 5) AS BIGINT) AS division_id_5,
           CAST(count(*) FILTER (WHERE division_id = 6) AS BIGINT) AS division_id_6,
           CAST(count(*) FILTER (WHERE division_id = 7) AS BIGINT) AS division_id_7,
           CAST(count(*) FILTER (WHERE source_id = 1) AS BIGINT) AS source_id_1,
           CAST(count(*) FILTER (WHERE source_id = 2) AS BIGINT) AS source_id_2,
           CAST(count(*) FILTER (WHERE source_id = 3) AS BIGINT) AS source_id_3,
           CAST(count(*) FILTER (WHERE source_id = 4) AS BIGINT) AS source_id_4
    FROM receipt_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
),
return_stats AS (
    SELECT customer_id,
           CAST(count(*) FILTER (WHERE source_id = 10) AS BIGINT) AS source_id_10,
           CAST(sum(return_id) AS BIGINT) AS sum_returns
    FROM return_lines GROUP BY customer_id
),
returned AS (
    SELECT l.customer_id, CAST(count(DISTINCT l.receipt_id) AS BIGINT) AS receipts_with_returns
    FROM receipt_lines l
    WHERE EXISTS (SELECT 1 FROM return_lines r
                  WHERE r.customer_id = l.customer_id AND r.receipt_id = l.receipt_id
                    AND r.product_id = l.product_id)
    GROUP BY l.customer_id
),
joined AS (
    SELECT p.*, ls.sum_orders, rs.min_order, rs.mean_order, rs.max_order, rs.count_orders,
           ls.sum_item_qty, rs.min_item_qty, rs.mean_item_qty, rs.max_item_qty,
           ls.division_id_4, ls.division_id_5, ls.division_id_6, ls.division_id_7,
           ls.source_id_1, ls.source_id_2, ls.source_id_3, ls.source_id_4,
           coalesce(rt.source_id_10, 0) AS source_id_10,
           coalesce(rt.sum_returns, 0) AS sum_returns,
           coalesce(rw.receipts_with_returns, 0) AS receipts_with_returns
    FROM profile p
    LEFT JOIN line_stats ls USING (customer_id)
    LEFT JOIN receipt_stats rs USING (customer_id)
    LEFT JOIN return_stats rt USING (customer_id)
    LEFT JOIN returned rw USING (customer_id)
)
SELECT customer_id, churn_label, premier_1, premier_2, premier_3, premier_4, premier_5, premier_6,
       age, male, female, tenure_days,
       sum_orders, min_order, mean_order, max_order, count_orders,
       sum_item_qty, min_item_qty, mean_item_qty, max_item_qty,
       division_id_4, division_id_5, division_id_6, division_id_7,
       source_id_1, source_id_2, source_id_3, source_id_4,
       source_id_10, sum_returns,
       CASE WHEN sum_item_qty IS NULL OR sum_returns = 0 THEN 0.0
            ELSE sum_item_qty / sum_returns END AS ratio_items_returns,
       receipts_with_returns,
       CASE WHEN sum_orders IS NULL THEN NULL
            WHEN receipts_with_returns <> 0 THEN sum_orders / receipts_with_returns
            WHEN sum_orders <> 0 THEN 0.0
            ELSE NULL END AS ratio_orders_returns
FROM joined
