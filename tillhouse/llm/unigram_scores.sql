-- Each document's tokens and its add-one unigram score. The empty token is the end. For DuckDB.
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS lowered
    FROM documents
),
tokens AS (
    SELECT number, doc_id, held_out,
           unnest(list_append(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM numbered
),
counts AS (SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(uses), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
       sum(log10((coalesce(uses, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY number, doc_id, held_out, train_tokens
