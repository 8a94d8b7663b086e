, ranges AS (
    SELECT label, coalesce(lag(cum_weight) OVER (ORDER BY cum_weight), 0.0) AS lo, cum_weight AS hi
    FROM (SELECT DISTINCT ON (cum_weight) label, cum_weight FROM country_weights)
), drawn AS (
    SELECT topic, "partition", "offset",
           CAST(CAST(('0x' || substr(md5(topic || ':' || CAST("partition" AS VARCHAR) || ':' || CAST("offset" AS VARCHAR)), 1, 8)) AS UBIGINT) AS DOUBLE)
               / 4294967296.0 AS u
    FROM distinct_messages
)
SELECT d.topic, d."partition", d."offset", d.u, coalesce(r.label, 'All Other') AS label
FROM drawn d LEFT JOIN ranges r ON d.u >= r.lo AND d.u < r.hi
