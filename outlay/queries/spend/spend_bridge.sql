-- uses: exact_lines
WITH booked AS (
    FROM exact_lines WHERE category IS NOT NULL AND order_year IS NOT NULL
),
compared_years AS (
    SELECT order_year AS this_year FROM booked INTERSECT SELECT order_year + 1 FROM booked
),
items AS (
    SELECT category, item, this_year,
        (sum(amount) FILTER (order_year < this_year))::DOUBLE AS old_spend,
        (sum(amount) FILTER (order_year = this_year))::DOUBLE AS new_spend,
        sum(quantity) FILTER (order_year < this_year AND item IS NOT NULL) AS old_units,
        sum(quantity) FILTER (order_year = this_year AND item IS NOT NULL) AS new_units,
        old_spend / old_units AS old_price,
        new_spend / new_units AS new_price
    FROM booked JOIN compared_years ON order_year BETWEEN this_year - 1 AND this_year
    GROUP BY category, item, this_year
)
SELECT category, this_year AS order_year,
    coalesce(sum(old_spend), 0) AS prior_spend,
    coalesce(sum((new_price - old_price) * new_units), 0) AS price_effect,
    coalesce(sum((new_units - old_units) * old_price), 0) AS volume_effect,
    sum(if(item IS NOT NULL AND old_spend IS NULL, new_spend, 0)) AS new_items_effect,
    sum(if(item IS NOT NULL AND new_spend IS NULL, -old_spend, 0)) AS dropped_items_effect,
    sum(if(item IS NULL, coalesce(new_spend, 0) - coalesce(old_spend, 0), 0)) AS no_item_effect,
    coalesce(sum(new_spend), 0) AS spend,
    100 * sum(new_spend) FILTER (old_price IS NOT NULL) / nullif(sum(old_price * new_units), 0)
        AS price_index
FROM items
GROUP BY category, this_year
