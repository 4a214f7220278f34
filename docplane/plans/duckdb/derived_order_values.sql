SELECT _id, CAST(date_trunc('month', placedAt) AS DATE) AS month, CAST(CAST(updatedAt AS DATE) - CAST(placedAt AS DATE) AS INTEGER) AS days_to_update,
lower(trim(status, ' ')) AS status_clean, CAST(round(total, 0) AS DOUBLE) AS total_rounded, upper(shipping.address.city) AS city_upper FROM order_docs
