WITH chosen AS {{promoted_version}}
SELECT * FROM {{applicant_scores}}
