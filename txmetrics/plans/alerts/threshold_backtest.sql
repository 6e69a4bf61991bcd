-- Verdicts against flags, for the thresholds 1 to 20.
WITH judged AS (
    SELECT is_fraud, coalesce(max(score), 0) AS score
    FROM fraud_labels JOIN $scored_log USING (tx_id)
    WHERE direction = 'sent'
    GROUP BY tx_id, is_fraud
), counts AS (
    SELECT CAST(threshold AS INTEGER) AS threshold,
        (SELECT count(*) FROM judged WHERE score >= threshold AND is_fraud) AS true_positives,
        (SELECT count(*) FROM judged WHERE score >= threshold AND NOT is_fraud) AS false_positives,
        (SELECT count(*) FROM judged WHERE score < threshold AND is_fraud) AS false_negatives,
        (SELECT count(*) FROM judged WHERE score < threshold AND NOT is_fraud) AS true_negatives
    FROM range(1, 21) thresholds(threshold)
)
SELECT *,
    true_positives / nullif(true_positives + false_positives, 0) AS alert_precision,
    true_positives / nullif(true_positives + false_negatives, 0) AS fraud_recall
FROM counts
