-- with: finite_periods
WITH counts AS (
    SELECT column_name, count(*) AS copies
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM finite_periods)
          ON COLUMNS(*) INTO NAME column_name VALUE text)
    GROUP BY column_name, if(text = '-0.0' AND column_name <> 'num_pce', '0.0', text)
)
SELECT column_name, (SELECT count(*) FROM meter_periods) AS row_count,
       ((SELECT count(*) FROM meter_periods) - coalesce(sum(copies), 0))::BIGINT AS null_count,
       count(copies) AS distinct_count, coalesce(max(copies), 0) AS top_value_count
FROM (DESCRIBE meter_periods) LEFT JOIN counts USING (column_name)
GROUP BY column_name
