-- A trace's class is 1 for an inflow, -1 for an outflow and 0 for neither.
-- uses: tagged_traces
WITH classes AS (
    SELECT day, wei, (to_since IS NOT NULL)::INTEGER - (from_since IS NOT NULL)::INTEGER AS new_class,
           ((to_since < TIMESTAMPTZ '2025-04-15 00:00:00+00') IS TRUE)::INTEGER
               - ((from_since < TIMESTAMPTZ '2025-04-15 00:00:00+00') IS TRUE)::INTEGER AS old_class
    FROM tagged_traces
    WHERE success AND from_address IS NOT NULL AND to_address IS NOT NULL
)
SELECT day, sum(if(old_class = 1, wei, 0)) / 1e18 AS old_inflow, sum(if(old_class = -1, wei, 0)) / 1e18 AS old_outflow,
       sum(if(new_class = 1, wei, 0)) / 1e18 AS new_inflow, sum(if(new_class = -1, wei, 0)) / 1e18 AS new_outflow,
       count(*) FILTER (old_class != new_class) AS reclassified
FROM classes
WHERE old_class != 0 OR new_class != 0
GROUP BY day
