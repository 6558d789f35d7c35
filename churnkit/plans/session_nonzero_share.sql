-- Known customers with sessions: share of visits with each counter non-zero.
SELECT customer_id,
       count(*) FILTER (WHERE page_view_count <> 0) / count(*) AS p_not0_page_view_count,
       count(*) FILTER (WHERE non_page_view_events_count <> 0) / count(*) AS p_not0_non_page_view_events_count,
       count(*) FILTER (WHERE product_view_count <> 0) / count(*) AS p_not0_product_view_count,
       count(*) FILTER (WHERE product_views_distinct_count <> 0) / count(*) AS p_not0_product_views_distinct_count,
       count(*) FILTER (WHERE products_added_to_bag_count <> 0) / count(*) AS p_not0_products_added_to_bag_count,
       count(*) FILTER (WHERE products_saved_for_later_from_product_page_count <> 0) / count(*) AS p_not0_products_saved_for_later_from_product_page_count,
       count(*) FILTER (WHERE products_saved_for_later_from_category_page_count <> 0) / count(*) AS p_not0_products_saved_for_later_from_category_page_count,
       count(*) FILTER (WHERE products_purchased_distinct_count <> 0) / count(*) AS p_not0_products_purchased_distinct_count,
       count(*) FILTER (WHERE products_purchased_total_count <> 0) / count(*) AS p_not0_products_purchased_total_count
FROM web_sessions
WHERE customer_id IN (SELECT customer_id FROM shoppers)
GROUP BY customer_id
