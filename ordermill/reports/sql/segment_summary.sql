SELECT segment, count(*) AS customers, fsum(total_spent) AS total_revenue, favg(total_spent) AS avg_spent
FROM $mart_customer_segments
GROUP BY segment
