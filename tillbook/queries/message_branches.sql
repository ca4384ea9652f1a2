-- Each message's first listed branch, and whether it is done or pending.
WITH carried AS (
    SELECT m.id, upper(l.name) AS name
    FROM (SELECT id, unnest(label_ids) AS label_id FROM mail_messages) AS m
    JOIN mail_labels AS l ON l.id = m.label_id
),
labelled AS (
    SELECT m.id AS msg_id,
        arg_min(b.etiqueta, b.list_pos) AS etiqueta,
        count(*) FILTER (c.name = 'PROCESADO') > 0 AS done
    FROM (SELECT DISTINCT id FROM mail_messages) AS m
    LEFT JOIN carried AS c USING (id)
    LEFT JOIN branches AS b ON upper(b.etiqueta) = c.name
    GROUP BY m.id
)
SELECT *, etiqueta IS NOT NULL AND NOT done AS pending
FROM labelled
