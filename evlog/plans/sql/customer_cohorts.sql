-- Customers by month of their first order, and how many order again in each later month.
WITH created AS (SELECT entity_id, event_id, occurred_at, event_data->'$.customer.customerId' AS customer FROM domain_events
                 WHERE json_valid(event_data) AND event_data->>'$."$type"' = 'OrderCreated'
                 QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY occurred_at, event_id) = 1),
     orders AS (SELECT customer->>'$' AS customer, CAST(date_trunc('month', occurred_at) AS DATE) AS month FROM created
                WHERE json_type(customer) = 'VARCHAR' AND regexp_matches(customer->>'$', '[^\s]')),
     cohorts AS (SELECT customer, min(month) AS cohort_month FROM orders GROUP BY ALL),
     cells AS (SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INT) AS months_later, count(DISTINCT customer) AS customers, count(*) AS orders
               FROM orders JOIN cohorts USING (customer) GROUP BY ALL)
SELECT *, customers / (SELECT count(*) FROM cohorts c WHERE c.cohort_month = cells.cohort_month) AS share FROM cells
