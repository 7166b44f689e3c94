-- uses: retrieve_top_k
SELECT question_id,
       concat('RAG 检索到的上下文:',
              string_agg(chr(10) || '- RAG Rule: ' || replace(text, '**', ''), '' ORDER BY rank)) AS context
FROM user_questions LEFT JOIN retrieve_top_k USING (question_id) LEFT JOIN rule_docs USING (rule_id)
GROUP BY question_id
