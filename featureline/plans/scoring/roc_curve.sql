WITH flags AS (
    SELECT cutoff::INTEGER AS cutoff_percent, target, probability >= cutoff / 100 AS flagged
    FROM range(100) c(cutoff)
    LEFT JOIN {{promoted_scores}} s ON target IS NOT NULL
)
SELECT cutoff_percent,
       count(*) FILTER (flagged AND target = 1) AS true_positives,
       count(*) FILTER (flagged AND target = 0) AS false_positives,
       count(*) FILTER (NOT flagged AND target = 1) AS false_negatives,
       count(*) FILTER (NOT flagged AND target = 0) AS true_negatives,
       avg(flagged::INTEGER) FILTER (target = 1) AS true_positive_rate,
       avg(flagged::INTEGER) FILTER (target = 0) AS false_positive_rate,
       avg(target) FILTER (flagged) AS flagged_default_rate
FROM flags
GROUP BY ALL
