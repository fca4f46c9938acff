-- Split district labels, clean counts, derive totals and shares.
WITH t AS (
    SELECT schuljahr, stadt, stadtteil, regexp_replace(stadtteil, '^\s+|\s+$', '', 'g') AS label,
           COALESCE(CASE WHEN regexp_matches(trim(maennlich), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trunc(CAST(trim(maennlich) AS DOUBLE)) AS BIGINT) END, 0) AS maennlich,
           COALESCE(CASE WHEN regexp_matches(trim(weiblich), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trunc(CAST(trim(weiblich) AS DOUBLE)) AS BIGINT) END, 0) AS weiblich,
           COALESCE(CASE WHEN regexp_matches(trim(deutsch), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trunc(CAST(trim(deutsch) AS DOUBLE)) AS BIGINT) END, 0) AS deutsch,
           COALESCE(CASE WHEN regexp_matches(trim(nichtdeutsch), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trunc(CAST(trim(nichtdeutsch) AS DOUBLE)) AS BIGINT) END, 0) AS nichtdeutsch
    FROM school_counts
)
SELECT schuljahr, stadt, stadtteil,
       CASE WHEN regexp_matches(label, '^[0-9]+\s+.+$') THEN CAST(regexp_extract(label, '^([0-9]+)\s+(.+)$', 1) AS BIGINT) END AS district_code,
       CASE WHEN regexp_matches(label, '^[0-9]+\s+.+$') THEN regexp_extract(label, '^([0-9]+)\s+(.+)$', 2) ELSE label END AS district_name,
       maennlich, weiblich, deutsch, nichtdeutsch, maennlich + weiblich AS total_students,
       CASE WHEN maennlich + weiblich <> 0 THEN maennlich / (maennlich + weiblich) WHEN maennlich = 0 THEN 0.0 END AS male_share,
       CASE WHEN maennlich + weiblich <> 0 THEN nichtdeutsch / (maennlich + weiblich) WHEN nichtdeutsch = 0 THEN 0.0 END AS non_german_share
FROM t
