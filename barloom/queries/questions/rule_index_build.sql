WITH counted AS (
    SELECT rule_id, text,
           [len([c FOR c IN regexp_extract_all(text, '(?s).') IF unicode(c) % 32 = j])::DOUBLE
            FOR j IN range(32)] AS counts
    FROM rule_docs WHERE text <> ''
)
SELECT rule_id, text, sha256(text) AS text_sha256,
       [(n / sqrt(list_dot_product(counts, counts)))::FLOAT FOR n IN counts] AS embedding
FROM counted
