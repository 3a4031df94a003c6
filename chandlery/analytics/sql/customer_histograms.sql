WITH numbers AS (
    SELECT 'n_sales' AS measure, 20 AS bins, n_sales * 100 AS cents FROM customer_frequency
    UNION ALL
    SELECT 'sales_per_30_days', 15, (sales_per_30_days::VARCHAR::DECIMAL(14, 2) * 100)::BIGINT
    FROM customer_frequency
), edges AS (
    SELECT measure, bins, min(cents) - if(min(cents) = max(cents), 50, 0) AS low,
        max(cents) + if(min(cents) = max(cents), 50, 0) AS high, unnest(range(1, bins + 1)) AS bin
    FROM numbers
    WHERE cents IS NOT NULL
    GROUP BY measure, bins
)
SELECT measure, bin::INT AS bin, (low + (high - low) * (bin - 1) / bins) / 100 AS lower_edge,
    (low + (high - low) * bin / bins) / 100 AS upper_edge,
    count(*) FILTER ((cents - low) * bins >= (high - low) * (bin - 1)
        AND ((cents - low) * bins < (high - low) * bin OR bin = bins)) AS n_rows
FROM edges JOIN numbers USING (measure, bins)
GROUP BY measure, edges.bin, bins, low, high
