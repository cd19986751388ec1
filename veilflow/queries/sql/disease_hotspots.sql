WITH cells AS (
    SELECT city, disease, count(*) AS observed, sum(count(*)) OVER (PARTITION BY city) AS in_city,
        in_city * sum(count(*)) OVER (PARTITION BY disease) / sum(count(*)) OVER () AS expected
    FROM current_patients
    WHERE city IS NOT NULL AND disease IS NOT NULL
    GROUP BY city, disease
)
SELECT disease, row_number() OVER (PARTITION BY disease ORDER BY observed / in_city DESC, city)::INT AS hotspot_rank,
    city, observed, expected, observed / expected AS ratio
FROM cells
WHERE observed >= 5
QUALIFY hotspot_rank <= 10
