SELECT feature, place, target, x[place] AS value, if(isnan(unfilled[place]), NULL, unfilled[place]) AS present
FROM {{applicant_inputs}} a
JOIN {{feature_names}} f ON target IS NOT NULL
