WITH top_level AS (
    SELECT table_name, b.id, ingested_at, m.key, m.value, m.type
    FROM (SELECT * FROM (${bronze_documents}) WHERE json_type(d) = 'OBJECT') b, json_each(d) m
), entries AS (
    SELECT table_name, t.id, ingested_at, e.value
    FROM (SELECT * FROM top_level WHERE starts_with(key, 'Time Series') AND type = 'OBJECT') t,
        json_each(t.value) e
    WHERE e.type = 'OBJECT'
), members AS (
    SELECT table_name, id, ingested_at, 'document' AS key_level, key, type FROM top_level
    UNION ALL
    SELECT table_name, e.id, ingested_at, 'entry', m.key, m.type
    FROM entries e, json_each(e.value) m
)
SELECT table_name, key_level, key AS key_name,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('OBJECT', 'ARRAY', 'NULL', 'BOOLEAN') THEN lower(type)
        ELSE 'number'
    END AS json_type,
    count(*) AS occurrences, count(DISTINCT id) AS documents,
    min(ingested_at) AS first_seen_at, max(ingested_at) AS last_seen_at
FROM members
GROUP BY ALL
