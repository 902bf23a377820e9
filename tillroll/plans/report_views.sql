-- The customer and product reports as views for SQL users, with the rules of
-- tillroll.functions.rules. Order lines are summed per key before they meet names.

CREATE OR REPLACE FUNCTION {schema}.complete_months(since DATE, until DATE) RETURNS BIGINT
RETURN CAST(months_between(trunc(until, 'MM'), trunc(since, 'MM')) AS BIGINT) + CASE
    WHEN trunc(until, 'MM') > trunc(since, 'MM') AND day(until) < day(since) THEN -1
    WHEN trunc(until, 'MM') < trunc(since, 'MM') AND day(until) > day(since) THEN 1
    ELSE 0 END;

CREATE OR REPLACE FUNCTION {schema}.whole_ratio(amount BIGINT, parts BIGINT) RETURNS BIGINT
RETURN CAST(sign(amount) * sign(parts) AS BIGINT) * ((2 * abs(amount) + abs(parts)) DIV nullif(2 * abs(parts), 0));

CREATE OR REPLACE VIEW {schema}.report_customers AS
WITH buyers AS (
    SELECT known.customer_key AS buyer, min(order_date) AS first_day, max(order_date) AS last_day,
           count(DISTINCT order_number) AS orders, count(DISTINCT product_key) AS products,
           sum(sales_amount) AS spent, sum(quantity) AS units
    FROM {schema}.fact_sales AS line
    LEFT JOIN (SELECT DISTINCT customer_key FROM {schema}.dim_customers) AS known USING (customer_key)
    WHERE order_date IS NOT NULL
    GROUP BY known.customer_key
), people AS (
    SELECT customer_key, customer_number, first_name || ' ' || last_name AS customer_name,
           CAST(floor(date_diff(current_date(), birthdate) / 365) AS BIGINT) AS customer_age, count(*) AS copies
    FROM {schema}.dim_customers
    GROUP BY ALL
), measured AS (
    SELECT people.*, last_day, orders, products, spent * coalesce(copies, 1) AS total, units * coalesce(copies, 1) AS pieces,
           {schema}.complete_months(first_day, last_day) AS span
    FROM buyers LEFT JOIN people ON buyer = customer_key
)
SELECT customer_key, customer_number, customer_name, customer_age,
       CASE WHEN customer_age < 20 THEN 'Under 20'
            WHEN customer_age < 50 THEN concat(customer_age DIV 10, '0 - ', customer_age DIV 10, '9')
            ELSE '50+' END AS age_group,
       CASE WHEN span >= 12 AND total <= 5000 THEN 'Regular' WHEN span > 12 AND total > 5000 THEN 'VIP' ELSE 'New' END AS customer_segment,
       last_day AS last_order_date, {schema}.complete_months(last_day, current_date()) AS recency,
       orders AS total_orders, total AS total_sales, pieces AS total_quantity, products AS total_products,
       span AS customer_lifespan,
       if(total = 0, 0, {schema}.whole_ratio(total, orders)) AS avg_order_value,
       if(span = 0, total, {schema}.whole_ratio(total, span)) AS avg_monthly_spend
FROM measured;

CREATE OR REPLACE VIEW {schema}.report_products AS
WITH sold AS (
    SELECT known.product_key AS item, min(order_date) AS first_day, max(order_date) AS last_day,
           count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers,
           sum(sales_amount) AS earned, sum(quantity) AS units,
           avg(try_divide(CAST(sales_amount AS DOUBLE), CAST(quantity AS DOUBLE))) AS unit_price
    FROM {schema}.fact_sales AS line
    LEFT JOIN (SELECT DISTINCT product_key FROM {schema}.dim_products) AS known USING (product_key)
    WHERE order_date IS NOT NULL
    GROUP BY known.product_key
), range AS (
    SELECT product_key, product_name, category, subcategory, cost, count(*) AS copies
    FROM {schema}.dim_products
    GROUP BY ALL
), measured AS (
    SELECT range.*, last_day, orders, customers, unit_price, earned * coalesce(copies, 1) AS total,
           units * coalesce(copies, 1) AS pieces, {schema}.complete_months(first_day, last_day) AS span
    FROM sold LEFT JOIN range ON item = product_key
)
SELECT product_key, product_name, category, subcategory, cost, last_day AS last_sale_date,
       {schema}.complete_months(last_day, current_date()) AS recency_in_months,
       CASE WHEN total > 50000 THEN 'High Performer' WHEN total = 50000 THEN 'Mid-Range' ELSE 'Low Performer' END AS product_segment,
       span AS product_lifespan, orders AS total_orders, total AS total_sales, pieces AS total_quantity,
       customers AS total_customers, rint(unit_price * 10) / 10 AS avg_selling_price,
       if(orders = 0, 0, {schema}.whole_ratio(total, orders)) AS avg_order_revenue,
       if(span = 0, total, {schema}.whole_ratio(total, span)) AS avg_monthly_revenue
FROM measured;
