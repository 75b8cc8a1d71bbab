SELECT order_id, order_date, customer_id, region, product, quantity, price
FROM order_lines
WHERE (customer_id IS NULL OR length(customer_id) <= 10)
  AND (region IS NULL OR length(region) <= 20)
  AND (product IS NULL OR length(product) <= 50)
