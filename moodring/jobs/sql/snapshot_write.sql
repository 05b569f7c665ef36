SELECT panel, regexp_replace(regexp_replace(file_name, '^social_', ''), '\.csv$', '') AS batch, line_no,
       obs_date AS date, CASE WHEN NOT isfinite(social_score) AND NOT isinf(social_score) THEN NULL ELSE social_score END AS social_score
FROM social_files WHERE obs_date IS NOT NULL
