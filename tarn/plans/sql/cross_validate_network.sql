WITH entries AS (
    SELECT *, (((survey_lake_id + obs_year) % 10 + 10) % 10)::INT AS fold
    FROM {{candidate_families}}
    WHERE structure IN ('expert', 'empty')
),
trained AS (
    SELECT *,
        count(*) OVER (PARTITION BY structure, node, given, node_state)
            - count(*) OVER (PARTITION BY structure, node, given, node_state, fold) AS njk,
        count(*) OVER (PARTITION BY structure, node, given)
            - count(*) OVER (PARTITION BY structure, node, given, fold) AS nj
    FROM entries
),
years AS (
    SELECT structure, fit_rule, fold, bool_or(njk + prior = 0) AS impossible,
        -sum(ln(nullif(njk + prior / (r * q), 0) / (nj + prior / q))) AS surprise
    FROM trained, (VALUES ('mle', 0), ('bayes', 1)) rules(fit_rule, prior)
    GROUP BY structure, fit_rule, fold, survey_lake_id, obs_year
)
SELECT structure, fit_rule, fold, count(*) AS n_test, count(*) FILTER (impossible) AS n_impossible,
    avg(surprise) FILTER (NOT impossible) AS loss
FROM years
GROUP BY ALL
