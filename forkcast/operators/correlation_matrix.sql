-- Pearson correlation of every ordered pair of five order-fact columns, pairwise complete.
WITH facts AS (
  SELECT o.total_amount, o.discount_applied, o.delivery_time_mins, r.avg_price_for_two, v.overall_rating
  FROM food_orders o
  JOIN restaurants r ON r.restaurant_id = o.restaurant_id
  LEFT JOIN reviews v ON v.order_id = o.order_id
)
SELECT 'total_amount' AS col_a, 'total_amount' AS col_b, CASE WHEN regr_count(total_amount, total_amount) >= 2 AND regr_sxx(total_amount, total_amount) > 0 AND regr_syy(total_amount, total_amount) > 0 THEN 1.0 END AS r FROM facts
UNION ALL SELECT 'total_amount' AS col_a, 'discount_applied' AS col_b, CASE WHEN regr_count(discount_applied, total_amount) >= 2 AND regr_sxx(discount_applied, total_amount) > 0 AND regr_syy(discount_applied, total_amount) > 0 THEN regr_sxy(discount_applied, total_amount) / sqrt(regr_sxx(discount_applied, total_amount) * regr_syy(discount_applied, total_amount)) END AS r FROM facts
UNION ALL SELECT 'total_amount' AS col_a, 'delivery_time_mins' AS col_b, CASE WHEN regr_count(delivery_time_mins, total_amount) >= 2 AND regr_sxx(delivery_time_mins, total_amount) > 0 AND regr_syy(delivery_time_mins, total_amount) > 0 THEN regr_sxy(delivery_time_mins, total_amount) / sqrt(regr_sxx(delivery_time_mins, total_amount) * regr_syy(delivery_time_mins, total_amount)) END AS r FROM facts
UNION ALL SELECT 'total_amount' AS col_a, 'avg_price_for_two' AS col_b, CASE WHEN regr_count(avg_price_for_two, total_amount) >= 2 AND regr_sxx(avg_price_for_two, total_amount) > 0 AND regr_syy(avg_price_for_two, total_amount) > 0 THEN regr_sxy(avg_price_for_two, total_amount) / sqrt(regr_sxx(avg_price_for_two, total_amount) * regr_syy(avg_price_for_two, total_amount)) END AS r FROM facts
UNION ALL SELECT 'total_amount' AS col_a, 'overall_rating' AS col_b, CASE WHEN regr_count(overall_rating, total_amount) >= 2 AND regr_sxx(overall_rating, total_amount) > 0 AND regr_syy(overall_rating, total_amount) > 0 THEN regr_sxy(overall_rating, total_amount) / sqrt(regr_sxx(overall_rating, total_amount) * regr_syy(overall_rating, total_amount)) END AS r FROM facts
UNION ALL SELECT 'discount_applied' AS col_a, 'total_amount' AS col_b, CASE WHEN regr_count(total_amount, discount_applied) >= 2 AND regr_sxx(total_amount, discount_applied) > 0 AND regr_syy(total_amount, discount_applied) > 0 THEN regr_sxy(total_amount, discount_applied) / sqrt(regr_sxx(total_amount, discount_applied) * regr_syy(total_amount, discount_applied)) END AS r FROM facts
UNION ALL SELECT 'discount_applied' AS col_a, 'discount_applied' AS col_b, CASE WHEN regr_count(discount_applied, discount_applied) >= 2 AND regr_sxx(discount_applied, discount_applied) > 0 AND regr_syy(discount_applied, discount_applied) > 0 THEN 1.0 END AS r FROM facts
UNION ALL SELECT 'discount_applied' AS col_a, 'delivery_time_mins' AS col_b, CASE WHEN regr_count(delivery_time_mins, discount_applied) >= 2 AND regr_sxx(delivery_time_mins, discount_applied) > 0 AND regr_syy(delivery_time_mins, discount_applied) > 0 THEN regr_sxy(delivery_time_mins, discount_applied) / sqrt(regr_sxx(delivery_time_mins, discount_applied) * regr_syy(delivery_time_mins, discount_applied)) END AS r FROM facts
UNION ALL SELECT 'discount_applied' AS col_a, 'avg_price_for_two' AS col_b, CASE WHEN regr_count(avg_price_for_two, discount_applied) >= 2 AND regr_sxx(avg_price_for_two, discount_applied) > 0 AND regr_syy(avg_price_for_two, discount_applied) > 0 THEN regr_sxy(avg_price_for_two, discount_applied) / sqrt(regr_sxx(avg_price_for_two, discount_applied) * regr_syy(avg_price_for_two, discount_applied)) END AS r FROM facts
UNION ALL SELECT 'discount_applied' AS col_a, 'overall_rating' AS col_b, CASE WHEN regr_count(overall_rating, discount_applied) >= 2 AND regr_sxx(overall_rating, discount_applied) > 0 AND regr_syy(overall_rating, discount_applied) > 0 THEN regr_sxy(overall_rating, discount_applied) / sqrt(regr_sxx(overall_rating, discount_applied) * regr_syy(overall_rating, discount_applied)) END AS r FROM facts
UNION ALL SELECT 'delivery_time_mins' AS col_a, 'total_amount' AS col_b, CASE WHEN regr_count(total_amount, delivery_time_mins) >= 2 AND regr_sxx(total_amount, delivery_time_mins) > 0 AND regr_syy(total_amount, delivery_time_mins) > 0 THEN regr_sxy(total_amount, delivery_time_mins) / sqrt(regr_sxx(total_amount, delivery_time_mins) * regr_syy(total_amount, delivery_time_mins)) END AS r FROM facts
UNION ALL SELECT 'delivery_time_mins' AS col_a, 'discount_applied' AS col_b, CASE WHEN regr_count(discount_applied, delivery_time_mins) >= 2 AND regr_sxx(discount_applied, delivery_time_mins) > 0 AND regr_syy(discount_applied, delivery_time_mins) > 0 THEN regr_sxy(discount_applied, delivery_time_mins) / sqrt(regr_sxx(discount_applied, delivery_time_mins) * regr_syy(discount_applied, delivery_time_mins)) END AS r FROM facts
UNION ALL SELECT 'delivery_time_mins' AS col_a, 'delivery_time_mins' AS col_b, CASE WHEN regr_count(delivery_time_mins, delivery_time_mins) >= 2 AND regr_sxx(delivery_time_mins, delivery_time_mins) > 0 AND regr_syy(delivery_time_mins, delivery_time_mins) > 0 THEN 1.0 END AS r FROM facts
UNION ALL SELECT 'delivery_time_mins' AS col_a, 'avg_price_for_two' AS col_b, CASE WHEN regr_count(avg_price_for_two, delivery_time_mins) >= 2 AND regr_sxx(avg_price_for_two, delivery_time_mins) > 0 AND regr_syy(avg_price_for_two, delivery_time_mins) > 0 THEN regr_sxy(avg_price_for_two, delivery_time_mins) / sqrt(regr_sxx(avg_price_for_two, delivery_time_mins) * regr_syy(avg_price_for_two, delivery_time_mins)) END AS r FROM facts
UNION ALL SELECT 'delivery_time_mins' AS col_a, 'overall_rating' AS col_b, CASE WHEN regr_count(overall_rating, delivery_time_mins) >= 2 AND regr_sxx(overall_rating, delivery_time_mins) > 0 AND regr_syy(overall_rating, delivery_time_mins) > 0 THEN regr_sxy(overall_rating, delivery_time_mins) / sqrt(regr_sxx(overall_rating, delivery_time_mins) * regr_syy(overall_rating, delivery_time_mins)) END AS r FROM facts
UNION ALL SELECT 'avg_price_for_two' AS col_a, 'total_amount' AS col_b, CASE WHEN regr_count(total_amount, avg_price_for_two) >= 2 AND regr_sxx(total_amount, avg_price_for_two) > 0 AND regr_syy(total_amount, avg_price_for_two) > 0 THEN regr_sxy(total_amount, avg_price_for_two) / sqrt(regr_sxx(total_amount, avg_price_for_two) * regr_syy(total_amount, avg_price_for_two)) END AS r FROM facts
UNION ALL SELECT 'avg_price_for_two' AS col_a, 'discount_applied' AS col_b, CASE WHEN regr_count(discount_applied, avg_price_for_two) >= 2 AND regr_sxx(discount_applied, avg_price_for_two) > 0 AND regr_syy(discount_applied, avg_price_for_two) > 0 THEN regr_sxy(discount_applied, avg_price_for_two) / sqrt(regr_sxx(discount_applied, avg_price_for_two) * regr_syy(discount_applied, avg_price_for_two)) END AS r FROM facts
UNION ALL SELECT 'avg_price_for_two' AS col_a, 'delivery_time_mins' AS col_b, CASE WHEN regr_count(delivery_time_mins, avg_price_for_two) >= 2 AND regr_sxx(delivery_time_mins, avg_price_for_two) > 0 AND regr_syy(delivery_time_mins, avg_price_for_two) > 0 THEN regr_sxy(delivery_time_mins, avg_price_for_two) / sqrt(regr_sxx(delivery_time_mins, avg_price_for_two) * regr_syy(delivery_time_mins, avg_price_for_two)) END AS r FROM facts
UNION ALL SELECT 'avg_price_for_two' AS col_a, 'avg_price_for_two' AS col_b, CASE WHEN regr_count(avg_price_for_two, avg_price_for_two) >= 2 AND regr_sxx(avg_price_for_two, avg_price_for_two) > 0 AND regr_syy(avg_price_for_two, avg_price_for_two) > 0 THEN 1.0 END AS r FROM facts
UNION ALL SELECT 'avg_price_for_two' AS col_a, 'overall_rating' AS col_b, CASE WHEN regr_count(overall_rating, avg_price_for_two) >= 2 AND regr_sxx(overall_rating, avg_price_for_two) > 0 AND regr_syy(overall_rating, avg_price_for_two) > 0 THEN regr_sxy(overall_rating, avg_price_for_two) / sqrt(regr_sxx(overall_rating, avg_price_for_two) * regr_syy(overall_rating, avg_price_for_two)) END AS r FROM facts
UNION ALL SELECT 'overall_rating' AS col_a, 'total_amount' AS col_b, CASE WHEN regr_count(total_amount, overall_rating) >= 2 AND regr_sxx(total_amount, overall_rating) > 0 AND regr_syy(total_amount, overall_rating) > 0 THEN regr_sxy(total_amount, overall_rating) / sqrt(regr_sxx(total_amount, overall_rating) * regr_syy(total_amount, overall_rating)) END AS r FROM facts
UNION ALL SELECT 'overall_rating' AS col_a, 'discount_applied' AS col_b, CASE WHEN regr_count(discount_applied, overall_rating) >= 2 AND regr_sxx(discount_applied, overall_rating) > 0 AND regr_syy(discount_applied, overall_rating) > 0 THEN regr_sxy(discount_applied, overall_rating) / sqrt(regr_sxx(discount_applied, overall_rating) * regr_syy(discount_applied, overall_rating)) END AS r FROM facts
UNION ALL SELECT 'overall_rating' AS col_a, 'delivery_time_mins' AS col_b, CASE WHEN regr_count(delivery_time_mins, overall_rating) >= 2 AND regr_sxx(delivery_time_mins, overall_rating) > 0 AND regr_syy(delivery_time_mins, overall_rating) > 0 THEN regr_sxy(delivery_time_mins, overall_rating) / sqrt(regr_sxx(delivery_time_mins, overall_rating) * regr_syy(delivery_time_mins, overall_rating)) END AS r FROM facts
UNION ALL SELECT 'overall_rating' AS col_a, 'avg_price_for_two' AS col_b, CASE WHEN regr_count(avg_price_for_two, overall_rating) >= 2 AND regr_sxx(avg_price_for_two, overall_rating) > 0 AND regr_syy(avg_price_for_two, overall_rating) > 0 THEN regr_sxy(avg_price_for_two, overall_rating) / sqrt(regr_sxx(avg_price_for_two, overall_rating) * regr_syy(avg_price_for_two, overall_rating)) END AS r FROM facts
UNION ALL SELECT 'overall_rating' AS col_a, 'overall_rating' AS col_b, CASE WHEN regr_count(overall_rating, overall_rating) >= 2 AND regr_sxx(overall_rating, overall_rating) > 0 AND regr_syy(overall_rating, overall_rating) > 0 THEN 1.0 END AS r FROM facts
