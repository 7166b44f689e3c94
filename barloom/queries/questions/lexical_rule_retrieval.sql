WITH texts AS (
    SELECT is_rule, id,
           regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '(?s).') AS points
    FROM (SELECT true AS is_rule, rule_id AS id, text FROM rule_docs
          UNION ALL
          SELECT false, question_id, question FROM user_questions)
), counts AS (
    SELECT is_rule, id, term, count(*) AS n
    FROM (SELECT is_rule, id, unnest(points[:-2]) || unnest(points[2:]) AS term FROM texts) GROUP BY ALL
), rarities AS (
    SELECT term, 1 + ln((1 + (SELECT count(text) FROM rule_docs)) / (1 + count(*))) AS rarity
    FROM counts WHERE is_rule GROUP BY term
), weights AS (
    SELECT is_rule, id, term,
           n * rarity / sqrt(sum((n * rarity) ** 2) OVER (PARTITION BY is_rule, id)) AS weight
    FROM counts JOIN rarities USING (term)
)
SELECT question_id,
       row_number() OVER (PARTITION BY question_id ORDER BY round(score, 9) DESC, rule_id)::INT AS rank,
       rule_id, score
FROM (SELECT q.id AS question_id, r.id AS rule_id, sum(q.weight * r.weight) AS score
      FROM weights q JOIN weights r USING (term) WHERE r.is_rule AND NOT q.is_rule GROUP BY ALL)
QUALIFY rank <= 3
