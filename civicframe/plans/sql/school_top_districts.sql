-- Ten largest and ten most non-German districts per school year and city.
WITH c AS ({{school_composition}}),
r AS (
    SELECT schuljahr, stadt, 'total_students' AS ranking, stadtteil, district_code, district_name,
           CAST(total_students AS DOUBLE) AS value FROM c
    UNION ALL
    SELECT schuljahr, stadt, 'non_german_share', stadtteil, district_code, district_name, non_german_share FROM c
), n AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY schuljahr, stadt, ranking
                   ORDER BY value DESC NULLS LAST, district_code ASC NULLS LAST, district_name, stadtteil) AS INTEGER) AS rank
    FROM r
)
SELECT schuljahr, stadt, ranking, rank, stadtteil, district_name, value FROM n WHERE rank <= 10
