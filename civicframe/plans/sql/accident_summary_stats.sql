-- Count, mean, sample deviation, min, interpolated quartiles and max per area and measure.
WITH m AS ({{accident_months_clean}}),
long AS (
    SELECT gebiet, 'personen_insgesamt' AS measure, CAST(personen_insgesamt AS DOUBLE) AS v FROM m
    UNION ALL SELECT gebiet, 'leichtverletzte', CAST(leichtverletzte AS DOUBLE) FROM m
    UNION ALL SELECT gebiet, 'schwerverletzte', CAST(schwerverletzte AS DOUBLE) FROM m
    UNION ALL SELECT gebiet, 'getoetete', CAST(getoetete AS DOUBLE) FROM m
)
SELECT gebiet, measure, COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       MAX(v) AS max
FROM long GROUP BY gebiet, measure
