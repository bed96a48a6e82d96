-- uses: whole_day_delay
WITH delays AS (SELECT least(greatest(atraso_dias, -30), 60) AS delay FROM whole_day_delay),
span AS (
    SELECT if(min(delay) = max(delay), 0.5, 0) AS slack, min(delay) - slack AS low, max(delay) + slack - low AS width
    FROM delays
    HAVING count(*) > 0
),
bins AS (SELECT low, width, CAST(unnest(range(1, 61)) AS INTEGER) AS bin FROM span)
SELECT bin, low + width * (bin - 1) / 60 AS lower_edge, low + width * bin / 60 AS upper_edge, count(delay) AS orders
FROM bins
LEFT JOIN delays ON 60 * (delay - low) >= width * (bin - 1) AND (60 * (delay - low) < width * bin OR bin = 60)
GROUP BY bin, low, width
