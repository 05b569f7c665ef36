WITH r AS (SELECT panel, obs_date AS date, file_name, line_no,
                  CASE WHEN NOT isfinite(social_score) AND NOT isinf(social_score) THEN NULL ELSE social_score END AS v
           FROM social_files WHERE obs_date IS NOT NULL),
w AS (SELECT panel, date, v AS winner_score FROM r
      QUALIFY row_number() OVER (PARTITION BY panel, date ORDER BY file_name, line_no) = 1)
SELECT panel, date, count(v) AS n_rows, count(DISTINCT v) AS n_values, min(v) AS min_score, max(v) AS max_score,
       any_value(w.winner_score) AS winner_score
FROM r JOIN w USING (panel, date)
GROUP BY panel, date HAVING count(DISTINCT v) >= 2
