-- with: finite_periods
WITH RECURSIVE periods AS MATERIALIZED (
    SELECT *, coalesce(contains(num_pce, 'E+'), false) AS mangled FROM finite_periods
), follows AS MATERIALIZED (
    SELECT a.row_id AS one, b.row_id AS other
    FROM periods a JOIN periods b
      ON a.date_fin_consommation = b.date_debut_consommation
     AND a.arf_index_brut_valeur_index = b.ard_index_brut_valeur_index
    WHERE a.mangled OR b.mangled
), touches AS MATERIALIZED (
    SELECT one, other, mangled, num_pce
    FROM (FROM follows UNION SELECT other, one FROM follows) JOIN periods ON other = row_id
), reach AS (
    SELECT row_id, row_id AS reached FROM periods WHERE mangled
    UNION
    SELECT row_id, other FROM reach JOIN touches ON reached = one WHERE mangled
), chains AS (
    SELECT row_id, min(reached) AS chain_id, count(*) AS chain_rows FROM reach GROUP BY row_id
), candidates AS (
    SELECT chain_id, count(DISTINCT num_pce) AS meters, min(num_pce) AS meter
    FROM chains JOIN touches ON row_id = one
    WHERE NOT mangled AND num_pce <> ''
    GROUP BY chain_id
)
SELECT chains.*, coalesce(meters, 0) AS candidate_count,
       if(meters = 1, meter, NULL) AS recovered_pce
FROM chains LEFT JOIN candidates USING (chain_id)
