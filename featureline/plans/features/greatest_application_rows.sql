SELECT *
FROM {{build_application_features}}
WHERE sk_id_curr IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sk_id_curr
    ORDER BY amt_income_total DESC NULLS LAST, amt_credit DESC NULLS LAST, amt_annuity DESC NULLS LAST,
             days_birth DESC NULLS LAST, days_employed DESC NULLS LAST) = 1
