-- uses: text_tokens
SELECT a.text AS text_a, b.text AS text_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM text_tokens a JOIN text_tokens b USING (token)
GROUP BY a.text, b.text, a.size, b.size
HAVING similarity >= 0.62
