WITH known AS (
  SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(quantity AS BIGINT) * price AS revenue
  FROM order_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
cohorts AS (SELECT customer_id, MIN(month) AS cohort FROM known GROUP BY customer_id),
sizes AS (SELECT cohort, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT cohort, CAST(datediff('month', cohort, month) AS INT) AS months_since, COUNT(DISTINCT customer_id) AS customers,
       ANY_VALUE(cohort_size) AS cohort_size, COUNT(DISTINCT customer_id) / ANY_VALUE(cohort_size) AS retention,
       CAST(COALESCE(SUM(revenue), 0) AS BIGINT) AS revenue
FROM known JOIN cohorts USING (customer_id) JOIN sizes USING (cohort)
GROUP BY cohort, month
