-- uses: supplier_scorecard
WITH ranked AS (
    SELECT round(spi * 100)::BIGINT AS points FROM supplier_scorecard WHERE rank_confident
),
bins AS (
    SELECT min(points) AS low, max(points) - low AS width, unnest(range(1, 25))::INT AS bin
    FROM ranked
    HAVING count(*) > 0
)
SELECT bin, (low + width * (bin - 1) / 24) / 100 AS spi_from,
    (low + width * bin / 24) / 100 AS spi_to,
    (
        SELECT count(*) FROM ranked
        WHERE 24 * (points - low) >= width * (bin - 1)
            AND (24 * (points - low) < width * bin OR bin = 24)
    ) AS suppliers
FROM bins
