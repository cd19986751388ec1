WITH entries AS (SELECT DISTINCT patient_id, city, post_code, disease FROM masked_records),
overall AS (SELECT disease, count(*) / sum(count(*)) OVER () AS share FROM entries GROUP BY disease),
classes AS (
    SELECT city, post_code, count(DISTINCT patient_id) AS k_patients, count(DISTINCT disease) AS l_diseases,
        list(disease) AS diseases, (SELECT list(overall) FROM overall) AS shares
    FROM entries
    GROUP BY city, post_code
)
SELECT city, post_code, k_patients, l_diseases,
    list_sum([
        abs(len([own FOR own IN diseases IF own IS NOT DISTINCT FROM usual.disease]) / len(diseases) - usual.share)
        FOR usual IN shares
    ]) / 2 AS t_distance,
    k_patients < 5 OR l_diseases < 2 AS at_risk
FROM classes
