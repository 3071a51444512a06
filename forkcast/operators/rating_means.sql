-- Mean food, delivery and overall rating, rounded half to even at two decimals.
SELECT round_even(avg(food_rating), 2) AS food, round_even(avg(delivery_rating), 2) AS delivery,
       round_even(avg(overall_rating), 2) AS overall
FROM reviews
