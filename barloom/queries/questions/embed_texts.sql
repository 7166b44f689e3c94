WITH counted AS (
    SELECT question_id, question,
           [len([c FOR c IN regexp_extract_all(concat(question), '(?s).') IF unicode(c) % 32 = j])::DOUBLE
            FOR j IN range(32)] AS counts
    FROM user_questions
)
SELECT question_id,
       CASE WHEN question <> ''
            THEN [(n / sqrt(list_dot_product(counts, counts)))::FLOAT FOR n IN counts] END AS embedding
FROM counted
