-- Receipt takings and counts by date and hour.
SELECT CAST(sale_time AS DATE) AS sale_date, CAST(hour(sale_time) AS INTEGER) AS sale_hour,
  CAST(SUM(total_amount) AS DECIMAL(38,2)) AS takings, CAST(COUNT(*) AS BIGINT) AS receipt_count
FROM receipts
GROUP BY 1, 2
