SELECT question_id,
       coalesce(regexp_matches(question, '请生成|画出|图表'), false) AS wants_chart,
       coalesce(regexp_matches(question, '条形图|排名|前'), false) AS wants_ranking,
       coalesce(nullif(regexp_extract(question, $$'([\pL\pN_]+|[A-Z0-9]+\.[A-Z]+)'$$, 1), ''), '市场/多股')
           AS subject
FROM user_questions
