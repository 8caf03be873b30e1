-- with: current_periods
WITH periods AS (
    SELECT row_id, num_pce, date_debut_consommation, date_fin_consommation,
           ard_index_brut_valeur_index::VARCHAR::DECIMAL(30, 2) AS opening,
           arf_index_brut_valeur_index::VARCHAR::DECIMAL(30, 2) AS closing,
           volume_brut::VARCHAR::DECIMAL(30, 2) AS volume
    FROM current_periods
    WHERE date_fin_consommation > date_debut_consommation AND opening + closing IS NOT NULL
      AND num_pce <> '' AND NOT contains(num_pce, 'E+')
), dials AS (
    SELECT *, lag(closing) OVER meter AS last_closing, lag(volume) OVER meter AS last_volume,
           date_debut_consommation = lag(date_fin_consommation) OVER meter AS adjoins,
           adjoins AND opening <> last_closing AS is_break,
           if(is_break AND ((closing - last_closing) % 100000 + 100000) % 100000 = volume,
              last_closing, opening) AS dial,
           row_number() OVER meter AS place
    FROM periods
    WINDOW meter AS (PARTITION BY num_pce ORDER BY date_debut_consommation, date_fin_consommation)
), steps AS (
    SELECT *, lag(dial) OVER (PARTITION BY num_pce ORDER BY place) AS last_dial,
           ((dial - last_dial) % 100000 + 100000) % 100000 AS step,
           dial < last_dial AND (is_break AND step IS DISTINCT FROM last_volume
                                 OR NOT adjoins AND step > 10000) AS is_replaced
    FROM dials
)
SELECT row_id, num_pce, date_debut_consommation,
       CASE WHEN is_replaced THEN 'replaced' WHEN is_break THEN 'wrong_index' ELSE 'ok' END AS finding,
       dial::DOUBLE AS dial_index,
       (sum(if(is_replaced, greatest(last_volume, 0), coalesce(step, dial)))
           OVER (PARTITION BY num_pce ORDER BY place))::DOUBLE AS continuous_index
FROM steps
