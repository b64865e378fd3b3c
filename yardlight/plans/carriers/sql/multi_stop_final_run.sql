-- The end of every run's route, found by walking back from the ends.
WITH RECURSIVE runs AS (
    SELECT active_vrid, min(next_vrid) AS successor FROM load_summary WHERE active_vrid IS NOT NULL GROUP BY ALL
), ended AS (
    SELECT active_vrid, active_vrid AS final_vrid, 0 AS legs_remaining,
           if(successor IS NULL, 'complete', 'dangling') AS outcome
    FROM runs
    WHERE successor IS NULL OR successor NOT IN (SELECT active_vrid FROM runs)
    UNION ALL
    SELECT r.active_vrid, e.final_vrid, e.legs_remaining + 1, e.outcome
    FROM runs r JOIN ended e ON r.successor = e.active_vrid
)
SELECT active_vrid, final_vrid, legs_remaining, ifnull(outcome, 'cycle') AS outcome
FROM runs LEFT JOIN ended USING (active_vrid)
