-- Each event's margin after every tree. With one bit per node, for trees of up to 128 nodes, a
-- leaf is reached if the splits above it send the event left exactly where its path goes left.
-- uses: clean_events, feature_generation_job
WITH RECURSIVE all_nodes AS (
    SELECT *, 1::UHUGEINT << node::UHUGEINT AS node_bit
    FROM (SELECT round_no, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, max_depth := 2)
          FROM model_trees)
), paths AS (
    SELECT round_no, 0 AS node, 0::UHUGEINT AS passes, 0::UHUGEINT AS turns_left FROM model_trees
    UNION ALL
    SELECT round_no, unnest([left_child, right_child]), passes | node_bit,
           unnest([turns_left | node_bit, turns_left])
    FROM paths
    JOIN all_nodes USING (round_no, node)
    WHERE feature IS NOT NULL
), inputs AS (
    SELECT seq, feature, value,
           CASE feature WHEN 'origin' THEN origin WHEN 'destination' THEN destination
                WHEN 'od_pair' THEN if(origin <= destination, origin || '-' || destination,
                                       destination || '-' || origin) END AS code
    FROM (UNPIVOT (SELECT seq, COLUMNS(* EXCLUDE (seq, ts, date_from, date_to))::DOUBLE
                   FROM feature_generation_job)
          ON COLUMNS(* EXCLUDE (seq)) INTO NAME feature VALUE value)
    JOIN clean_events USING (seq)
), decisions AS (
    SELECT seq, round_no, bit_or(node_bit) AS sends_left
    FROM inputs
    JOIN all_nodes USING (feature)
    WHERE coalesce(value <= threshold, list_contains(codes, code))
    GROUP BY ALL
)
SELECT seq, round_no, sum(leaf_value) OVER (PARTITION BY seq ORDER BY round_no) AS margin
FROM (SELECT seq, unnest((SELECT list(round_no) FROM model_trees)) AS round_no
      FROM feature_generation_job)
LEFT JOIN decisions USING (seq, round_no)
JOIN (SELECT * FROM paths JOIN all_nodes USING (round_no, node) WHERE feature IS NULL)
    USING (round_no)
WHERE coalesce(sends_left, 0) & passes = turns_left
