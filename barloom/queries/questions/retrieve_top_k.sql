WITH usable AS MATERIALIZED (
    SELECT question_id, rule_id, embedding::DOUBLE[] AS vector
    FROM (SELECT question_id, embedding FROM user_questions
          UNION ALL BY NAME
          SELECT rule_id, embedding FROM rule_docs WHERE text IS NOT NULL)
    WHERE len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32
      AND len([x FOR x IN embedding IF x <> 0]) > 0
)
SELECT question_id,
       row_number() OVER (PARTITION BY question_id ORDER BY round(score, 9) DESC, rule_id)::INT AS rank,
       rule_id, score
FROM (SELECT q.question_id, r.rule_id, list_cosine_similarity(q.vector, r.vector) AS score
      FROM usable q JOIN usable r ON q.question_id IS NOT NULL AND r.rule_id IS NOT NULL)
QUALIFY rank <= 3
