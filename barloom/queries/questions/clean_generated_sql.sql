WITH steps AS (
    SELECT question_id, '[\s\v\x{85}\pZ]' AS gap, '^' || gap || '+|' || gap || '+$' AS edges,
           regexp_replace(completion, concat_ws(gap || '*', '(?i)^', 'SQL', 'Query', ':'), '') AS no_label,
           regexp_replace(no_label, '(?i)```(sql)?' || gap || '*', '', 'g') AS no_fences,
           regexp_replace(regexp_replace(no_fences, edges, '', 'g'),
                          '(?i)^[\pL\pN_]+' || gap || '+(SELECT|INSERT|UPDATE|DELETE|CREATE|DROP)', '\1')
               AS bare
    FROM user_questions
)
SELECT question_id,
       replace(if(contains(bare, '--'), bare, replace(bare, chr(10), ' ')), '`', '') AS sql_text
FROM steps
