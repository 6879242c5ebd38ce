-- The distinct tokens of every description and typed line; a number stands for its value.
WITH words AS (
    SELECT text, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9./]+'))) AS word
    FROM (SELECT description AS text FROM item_master UNION SELECT description_text FROM purchase_orders)
), tokens AS (
    SELECT DISTINCT text, CASE
        WHEN regexp_full_match(word, '[0-9]+|[0-9]*\.[0-9]+') THEN '=' || word::DOUBLE
        WHEN regexp_full_match(word, '[0-9]+/0*[1-9][0-9]*')
            THEN '=' || (split_part(word, '/', 1)::DOUBLE / split_part(word, '/', 2)::DOUBLE)
        ELSE word END AS token
    FROM words
)
SELECT *, count(*) OVER (PARTITION BY text) AS size FROM tokens
