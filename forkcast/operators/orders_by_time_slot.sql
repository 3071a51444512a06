-- Orders per time slot in the fixed day order; null for an unused slot.
WITH slots(position, slot) AS (VALUES (0, 'Breakfast'), (1, 'Lunch'), (2, 'Snacks'), (3, 'Dinner'), (4, 'Late Night')),
counts AS (SELECT order_time_slot, count(*) AS n FROM food_orders GROUP BY order_time_slot)
SELECT CAST(s.position AS INT) AS position, s.slot, CAST(c.n AS BIGINT) AS n
FROM slots s LEFT JOIN counts c ON c.order_time_slot = s.slot
