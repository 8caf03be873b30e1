-- with: current_periods
WITH period_days AS (
    SELECT *, journee_gaziere + unnest(range(nb_jours_gaziers))::INTEGER AS gas_day
    FROM current_periods
    WHERE journee_gaziere IS NOT NULL AND nb_jours_gaziers >= 1 AND volume_brut >= 0
), weights AS (
    SELECT gas_day, avg(volume_brut) AS weight FROM period_days WHERE nb_jours_gaziers = 1 GROUP BY ALL
), weighted AS (
    SELECT *, sum(weight) OVER own AS total,
           bool_and(weight IS NOT NULL) OVER own AND total > 0 AS has_profile
    FROM period_days LEFT JOIN weights USING (gas_day)
    WHERE nb_jours_gaziers > 1
    WINDOW own AS (PARTITION BY row_id)
)
SELECT row_id, gas_day, num_pce, if(has_profile, 'profile', 'even') AS basis,
       if(has_profile, volume_brut * weight / total, volume_brut / nb_jours_gaziers) AS volume
FROM weighted
