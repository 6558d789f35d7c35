-- Known customers with sessions: min, mean and max of each counter.
SELECT customer_id,
       min(page_view_count) AS min_page_view_count,
       avg(page_view_count) AS mean_page_view_count,
       max(page_view_count) AS max_page_view_count,
       min(non_page_view_events_count) AS min_non_page_view_events_count,
       avg(non_page_view_events_count) AS mean_non_page_view_events_count,
       max(non_page_view_events_count) AS max_non_page_view_events_count,
       min(product_view_count) AS min_product_view_count,
       avg(product_view_count) AS mean_product_view_count,
       max(product_view_count) AS max_product_view_count,
       min(product_views_distinct_count) AS min_product_views_distinct_count,
       avg(product_views_distinct_count) AS mean_product_views_distinct_count,
       max(product_views_distinct_count) AS max_product_views_distinct_count,
       min(products_added_to_bag_count) AS min_products_added_to_bag_count,
       avg(products_added_to_bag_count) AS mean_products_added_to_bag_count,
       max(products_added_to_bag_count) AS max_products_added_to_bag_count,
       min(products_saved_for_later_from_product_page_count) AS min_products_saved_for_later_from_product_page_count,
       avg(products_saved_for_later_from_product_page_count) AS mean_products_saved_for_later_from_product_page_count,
       max(products_saved_for_later_from_product_page_count) AS max_products_saved_for_later_from_product_page_count,
       min(products_saved_for_later_from_category_page_count) AS min_products_saved_for_later_from_category_page_count,
       avg(products_saved_for_later_from_category_page_count) AS mean_products_saved_for_later_from_category_page_count,
       max(products_saved_for_later_from_category_page_count) AS max_products_saved_for_later_from_category_page_count,
       min(products_purchased_distinct_count) AS min_products_purchased_distinct_count,
       avg(products_purchased_distinct_count) AS mean_products_purchased_distinct_count,
       max(products_purchased_distinct_count) AS max_products_purchased_distinct_count,
       min(products_purchased_total_count) AS min_products_purchased_total_count,
       avg(products_purchased_total_count) AS mean_products_purchased_total_count,
       max(products_purchased_total_count) AS max_products_purchased_total_count
FROM web_sessions
WHERE customer_id IN (SELECT customer_id FROM shoppers)
GROUP BY customer_id
