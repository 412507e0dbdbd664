-- Each complete lake-year's cell in each node's table, under every candidate structure.
WITH nodes AS {{expert_nodes}},
years AS (
    SELECT survey_lake_id, obs_year, map(list(node), list(node_state)) AS state
    FROM {{yearly_classes}}
    GROUP BY survey_lake_id, obs_year
    HAVING count(node_state) = 17
),
structures AS (
    SELECT unnest(['expert', 'empty']) AS structure
    UNION ALL
    SELECT 'without ' || unnest(parents) || '>' || node FROM nodes
),
families AS (
    SELECT structure, node, len(levels) AS r,
        [p FOR p IN parents IF structure NOT IN ('empty', 'without ' || p || '>' || node)] AS kept
    FROM structures, nodes
),
sized AS (
    SELECT *, coalesce(list_product([n_levels[p] FOR p IN kept]), 1) AS q
    FROM families, (SELECT map(list(node), list(len(levels))) AS n_levels FROM nodes)
)
SELECT structure, node, r, q, survey_lake_id, obs_year, [state[p] FOR p IN kept] AS given,
    state[node] AS node_state
FROM years, sized
