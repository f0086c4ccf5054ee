-- uses: distinct_attempts
WITH RECURSIVE taken AS MATERIALIZED (
    SELECT row_number() OVER () AS attempt_no, count(*) OVER (PARTITION BY feed, provider) AS all_bodies, *
    FROM distinct_attempts
    WHERE status = 200 AND json_type(if(json_valid(body), body, NULL)) IN ('OBJECT', 'ARRAY')
),
nodes(attempt_no, field_path, node) AS (
    SELECT attempt_no, '$', CAST(body AS JSON) FROM taken
    UNION
    SELECT attempt_no,
        field_path || coalesce('.' || unnest(json_keys(node)), '[]'),
        unnest(if(json_type(node) = 'OBJECT', json_extract(node, '$.*'), json_extract(node, '$[*]')))
    FROM nodes
)
SELECT feed, provider, field_path,
    CASE json_type(node)
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number'
    END AS json_type,
    count(DISTINCT attempt_no) AS bodies, count(DISTINCT attempt_no) / max(all_bodies) AS share,
    min(run_ts) AS first_run, max(run_ts) AS last_run
FROM nodes
JOIN taken USING (attempt_no)
WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY')
GROUP BY 1, 2, 3, 4
