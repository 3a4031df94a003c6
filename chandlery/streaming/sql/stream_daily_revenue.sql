SELECT f.sale_date, channel, count(*) AS n_sales, coalesce(sum(quantity), 0)::BIGINT AS quantity,
    coalesce(sum(net), 0)::DECIMAL(24, 2) AS net, coalesce(sum(profit), 0)::DECIMAL(24, 2) AS profit,
    count(*) FILTER (make_timestamp(epoch_us(received_at))::DATE > f.sale_date) AS n_late
FROM gold_fact_sales f JOIN kept_sales ON id = sale_id
GROUP BY 1, 2
