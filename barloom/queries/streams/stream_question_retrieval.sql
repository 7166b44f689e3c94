-- uses: retrieve_top_k, tag_questions
SELECT question_id, coalesce(string_agg(rule_id, ',' ORDER BY rank), '') AS rule_ids, wants_chart, subject
FROM tag_questions LEFT JOIN retrieve_top_k USING (question_id) GROUP BY ALL
