-- Every cell of the expert network's tables, seen or not, with its counts.
WITH RECURSIVE nodes AS {{expert_nodes}},
classes AS {{yearly_classes}},
combinations(node, chosen) AS (
    SELECT node, []::VARCHAR[] FROM nodes
    UNION ALL
    SELECT c.node, list_append(chosen, p.node || '=' || unnest(p.levels))
    FROM combinations c JOIN nodes n USING (node) JOIN nodes p ON p.node = n.parents[len(chosen) + 1]
),
cells AS (
    SELECT node, chosen, unnest(levels) AS node_state, len(levels) AS r
    FROM combinations JOIN nodes USING (node)
    WHERE len(chosen) = len(parents)
),
years AS (
    SELECT map(list(node), list(node_state)) AS state FROM classes GROUP BY survey_lake_id, obs_year
),
seen AS (
    SELECT node, [p || '=' || state[p] FOR p IN parents] AS chosen, state[node] AS node_state
    FROM years, nodes
)
SELECT node, coalesce(array_to_string(chosen, ','), '') AS parent_states, node_state,
    coalesce(n, 0) AS n_rows, (sum(coalesce(n, 0)) OVER (PARTITION BY node, chosen))::BIGINT AS n_parent_rows,
    r, count(*) OVER (PARTITION BY node) / r AS q
FROM cells LEFT JOIN (SELECT *, count(*) AS n FROM seen GROUP BY ALL) USING (node, chosen, node_state)
