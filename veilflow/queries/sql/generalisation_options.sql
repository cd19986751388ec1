WITH by_postcode_level AS (SELECT *, unnest([0, 1, 2, 3]) AS postcode_level FROM current_patients),
classes AS (
    SELECT city_level, postcode_level, count(*) AS size
    FROM (SELECT *, unnest([0, 1, 2]) AS city_level FROM by_postcode_level)
    GROUP BY city_level, postcode_level,
        [city, region, '*'][city_level + 1], [post_code, post_code[:3], post_code[:2], '*'][postcode_level + 1]
),
options AS (
    SELECT city_level, postcode_level, count(size) AS n_classes,
        coalesce(sum(size) FILTER (size < 5), 0)::BIGINT AS n_suppressed,
        (coalesce(sum(size * size) FILTER (size >= 5), 0) + n_suppressed * coalesce(sum(size), 0))::BIGINT AS loss
    FROM (SELECT (n // 4)::INT AS city_level, (n % 4)::INT AS postcode_level FROM range(12) numbers (n))
    LEFT JOIN classes USING (city_level, postcode_level)
    GROUP BY city_level, postcode_level
)
SELECT *, row_number() OVER (ORDER BY loss, city_level, postcode_level) = 1 AS is_best FROM options
