WITH months AS (SELECT *, make_date(order_year, order_month, 1) AS first_day FROM $mart_monthly_revenue)
SELECT
    this.order_year, this.order_month, this.region, this.total_revenue,
    last_month.total_revenue AS prev_month_revenue,
    last_year.total_revenue AS prev_year_revenue,
    if(prev_month_revenue > 0, (this.total_revenue - prev_month_revenue) / prev_month_revenue * 100, NULL) AS mom_pct,
    if(prev_year_revenue > 0, (this.total_revenue - prev_year_revenue) / prev_year_revenue * 100, NULL) AS yoy_pct
FROM months AS this
LEFT JOIN months AS last_month
    ON last_month.region = this.region AND last_month.first_day + INTERVAL 1 MONTH = this.first_day
LEFT JOIN months AS last_year
    ON last_year.region = this.region AND last_year.first_day + INTERVAL 1 YEAR = this.first_day
