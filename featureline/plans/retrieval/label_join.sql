SELECT sk_id_curr,
       if(NOT isnan(f.amt_income_total), f.amt_income_total, 0) AS amt_income_total,
       if(NOT isnan(f.amt_credit), f.amt_credit, 0) AS amt_credit,
       if(NOT isnan(f.amt_annuity), f.amt_annuity, 0) AS amt_annuity,
       coalesce(f.days_birth, 0) AS days_birth,
       coalesce(f.days_employed, 0) AS days_employed,
       coalesce(target, 0) AS target
FROM {{build_application_features}} f
JOIN application_train USING (sk_id_curr)
