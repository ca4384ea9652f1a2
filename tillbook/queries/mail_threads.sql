-- Each message's thread, by following every reply in both directions.
WITH RECURSIVE messages AS (
    SELECT DISTINCT id,
        nullif(trim(
            list_filter(payload.headers, lambda h: lower(h.name) = 'message-id')[-1].value
        ), '') AS own_id,
        nullif(trim(
            list_filter(payload.headers, lambda h: lower(h.name) = 'in-reply-to')[-1].value
        ), '') AS answers
    FROM mail_messages
),
replies AS (
    SELECT r.id AS a, o.id AS b FROM messages AS r JOIN messages AS o ON r.answers = o.own_id
),
links AS (SELECT a, b FROM replies UNION ALL SELECT b, a FROM replies),
reached (msg_id, other) AS (
    SELECT id, id FROM messages
    UNION
    SELECT msg_id, b FROM reached JOIN links ON a = other
)
SELECT msg_id, min(other) AS thread_id, count(*) AS thread_size
FROM reached
GROUP BY msg_id
