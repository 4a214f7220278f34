SELECT 'total' AS column, COUNT(t) AS count, AVG(t) AS mean, STDDEV_SAMP(t) AS std, MIN(t) AS min, quantile_cont(t, 0.25) AS q25, quantile_cont(t, 0.5) AS q50, quantile_cont(t, 0.75) AS q75, MAX(t) AS max
FROM (SELECT CASE WHEN isnan(total) THEN NULL ELSE total END AS t FROM order_docs)
