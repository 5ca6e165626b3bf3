-- From list value to gross profit, per month.
-- uses: model.lines
WITH priced AS (
    SELECT *, if(kind = 'sale', units * list_price::DECIMAL(38, 4), 0) AS listed,
           if(kind = 'sale', revenue, 0) AS charged
    FROM lines
    WHERE revenue IS NOT NULL
)
SELECT month AS sales_month, sum(listed) AS list_value,
       sum(greatest(listed - charged, 0)) AS discounts,
       sum(greatest(charged - listed, 0)) AS surcharges,
       sum(charged - revenue) AS returned_value, sum(revenue) AS revenue,
       sum(if(discounted, revenue, 0)) AS discounted_revenue,
       sum(if(discounted, 0, revenue)) AS undiscounted_revenue,
       sum(revenue - profit) AS cost_of_goods, sum(profit) AS gross_profit,
       100 * sum(profit)::DOUBLE / nullif(sum(revenue), 0) AS margin_pct
FROM priced
GROUP BY month
