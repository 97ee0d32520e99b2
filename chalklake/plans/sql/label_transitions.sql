-- How the facts in both releases moved between states.
SELECT kode_indikator, old_state, new_state, count(*) AS school_count,
    count(*) / sum(count(*)) OVER (PARTITION BY kode_indikator, old_state) * 100 AS transition_pct
FROM ${facts_in_either_release}
WHERE old_state IS NOT NULL AND new_state IS NOT NULL
GROUP BY kode_indikator, old_state, new_state
