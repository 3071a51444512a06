-- Orders whose status is exactly 'Delivered'.
SELECT * FROM food_orders WHERE order_status = 'Delivered'
