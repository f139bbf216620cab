"""DuckDB SQL equivalents of the ``monitoring`` jobs."""

_PREDICTIONS_CTE = """calls AS (
    SELECT DISTINCT *, date_trunc('month', scored_at) AS month
    FROM deployed_scores WHERE score IS NOT NULL AND is_fraud IS NOT NULL
)"""

_CURVE_CTE_TEMPLATE = """points AS (
    SELECT {by}, score, sum(is_fraud) AS pos, sum(1 - is_fraud) AS neg FROM {rows} GROUP BY ALL
),
sums AS (
    SELECT *,
           sum(pos) OVER (PARTITION BY {by} ORDER BY score DESC)::BIGINT AS tp,
           sum(neg) OVER (PARTITION BY {by} ORDER BY score DESC)::BIGINT AS fp,
           sum(pos) OVER (PARTITION BY {by})::BIGINT AS p,
           sum(neg) OVER (PARTITION BY {by})::BIGINT AS n
    FROM points
),
curve AS (SELECT *, 2 * tp / (tp + fp + p) AS f1 FROM sums),
best AS (
    SELECT * FROM curve QUALIFY row_number() OVER (PARTITION BY {by} ORDER BY f1 DESC, score) = 1
),
areas AS (
    SELECT {by},
           sum(pos * (n - fp + neg / 2)) / nullif(max(p) * max(n), 0) AS roc_auc,
           sum(pos * tp / (tp + fp)) / nullif(max(p), 0) AS pr_auc
    FROM curve GROUP BY ALL
)"""

_MODEL_CURVE_CTE = (
    f"{_PREDICTIONS_CTE}, {_CURVE_CTE_TEMPLATE.format(rows='calls', by='model_name')}"
)

CONFUSION_COUNTS = """count(*) FILTER (score < threshold AND is_fraud = 0) AS tn,
       count(*) FILTER (score >= threshold AND is_fraud = 0) AS fp,
       count(*) FILTER (score < threshold AND is_fraud = 1) AS fn,
       count(*) FILTER (score >= threshold AND is_fraud = 1) AS tp,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score"""

_LATEST_PREDICTION_FILTER = """row_number() OVER (
        PARTITION BY model_name, transaction_id ORDER BY scored_at DESC, score_id DESC
    ) = 1"""

MODEL_METRICS_SQL = f"""
WITH {_MODEL_CURVE_CTE}
SELECT model_name, score AS threshold, tp / (tp + fp) AS precision,
       coalesce(tp / nullif(p, 0), 0) AS recall, f1 AS f1_score, roc_auc, pr_auc,
       printf('[[%d, %d], [%d, %d]]', n - fp, fp, p - tp, tp) AS confusion_matrix
FROM best JOIN areas USING (model_name)
"""

THRESHOLD_CURVE_SQL = f"""
WITH {_MODEL_CURVE_CTE}
SELECT model_name, score AS threshold, tp, fp, tp / (tp + fp) AS precision,
       coalesce(tp / nullif(p, 0), 0) AS recall,
       coalesce(fp / nullif(n, 0), 0) AS false_positive_rate, f1 AS f1_score
FROM curve
"""

FLAGGED_TRANSACTIONS_SQL = f"""
WITH {_MODEL_CURVE_CTE}
SELECT DISTINCT score_id, transaction_id, model_name, coalesce(best.score, 0.5) AS threshold,
       coalesce(logged.score >= threshold, false)::INT AS predicted_fraud,
       [['TN', 'FP'], ['FN', 'TP']][is_fraud + 1][predicted_fraud + 1] AS outcome
FROM deployed_scores AS logged LEFT JOIN best USING (model_name)
"""

THRESHOLD_FORWARD_CHECK_SQL = f"""
WITH {_PREDICTIONS_CTE}, {_CURVE_CTE_TEMPLATE.format(rows="calls", by="model_name, month")},
applied AS (
    SELECT calls.*, coalesce(best.score, 0.5) AS threshold
    FROM calls LEFT JOIN best
      ON best.model_name = calls.model_name AND best.month + INTERVAL 1 MONTH = calls.month
)
SELECT model_name, strftime(month, '%Y-%m') AS year_month, threshold, {CONFUSION_COUNTS}
FROM applied GROUP BY model_name, month, threshold
"""

GAINS_BY_DECILE_SQL = f"""
WITH {_PREDICTIONS_CTE},
ranked AS (
    SELECT *,
           (1 + 10 * (rank() OVER (model ORDER BY score DESC) - 1) // count(*) OVER model)::INT
               AS decile,
           nullif(sum(is_fraud) OVER model, 0) AS all_frauds,
           nullif(avg(is_fraud) OVER model, 0) AS base_rate
    FROM calls WINDOW model AS (PARTITION BY model_name)
)
SELECT model_name, decile, count(*) AS scored_rows, sum(is_fraud)::BIGINT AS frauds,
       min(score) AS min_score,
       sum(sum(is_fraud)) OVER (PARTITION BY model_name ORDER BY decile) / all_frauds
           AS captured_share,
       avg(is_fraud) / base_rate AS lift
FROM ranked GROUP BY model_name, decile, all_frauds, base_rate
"""

METRICS_BY_LOCATION_SQL = f"""
WITH {_PREDICTIONS_CTE},
places AS (SELECT DISTINCT transaction_id, location FROM card_transactions),
placed AS (
    SELECT *, 0.5 AS threshold
    FROM calls JOIN places USING (transaction_id) WHERE location IS NOT NULL
),
{_CURVE_CTE_TEMPLATE.format(rows="placed", by="model_name, location")},
cells AS (SELECT model_name, location, {CONFUSION_COUNTS} FROM placed GROUP BY 1, 2)
SELECT model_name, location, tn + fp + fn + tp AS scored_rows, fn + tp AS frauds,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall, roc_auc
FROM cells JOIN areas USING (model_name, location)
"""

_PREDICTIONS_WITH_AMOUNTS_CTE = f"""{_PREDICTIONS_CTE},
latest AS (SELECT * FROM calls QUALIFY {_LATEST_PREDICTION_FILTER}),
worth AS (SELECT transaction_id, max(amount) AS amount FROM card_transactions GROUP BY ALL),
priced AS (SELECT * FROM latest JOIN worth USING (transaction_id) WHERE amount IS NOT NULL)"""

COST_OPTIMAL_THRESHOLD_SQL = f"""
WITH {_PREDICTIONS_WITH_AMOUNTS_CTE},
options AS (
    SELECT model_name, score AS threshold, count(*) OVER flagged AS alerts,
           sum(round(amount * 100)::BIGINT * is_fraud) OVER flagged AS caught,
           sum(round(amount * 100)::BIGINT * is_fraud) OVER (PARTITION BY model_name) AS total
    FROM priced WINDOW flagged AS (PARTITION BY model_name ORDER BY score DESC)
    UNION ALL
    SELECT model_name, NULL, 0, 0, sum(round(amount * 100)::BIGINT * is_fraud)
    FROM priced GROUP BY model_name
)
SELECT model_name, threshold, alerts, caught / 100 AS caught_amount,
       (total - caught) / 100 AS missed_amount, (caught - 2500 * alerts) / 100 AS net_saving
FROM options
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY net_saving DESC, alerts) = 1
"""

ROC_AUC_CONFIDENCE_SQL = f"""
WITH {_MODEL_CURVE_CTE},
placed AS (
    SELECT model_name, is_fraud,
           if(is_fraud = 1, (n - fp + neg / 2) / nullif(n, 0), NULL) AS of_fraud,
           if(is_fraud = 0, (tp - pos / 2) / nullif(p, 0), NULL) AS of_legitimate
    FROM calls JOIN curve USING (model_name, score)
),
estimated AS (
    SELECT model_name, count(*) AS scored_rows, sum(is_fraud)::BIGINT AS frauds,
           avg(of_fraud) AS roc_auc,
           sqrt(var_samp(of_fraud) / count(of_fraud)
                + var_samp(of_legitimate) / count(of_legitimate)) AS standard_error,
           1.959963984540054 * standard_error AS reach
    FROM placed GROUP BY model_name
)
SELECT * EXCLUDE (reach),
       if(roc_auc - reach < 0, 0, roc_auc - reach) AS lower_bound,
       if(roc_auc + reach > 1, 1, roc_auc + reach) AS upper_bound
FROM estimated
"""

FRAUD_AMOUNT_CAUGHT_SQL = f"""
WITH {_PREDICTIONS_WITH_AMOUNTS_CTE}
SELECT model_name, count(*) AS transaction_count,
       coalesce(sum(amount) FILTER (score >= 0.5 AND is_fraud = 1), 0) AS caught_amount,
       coalesce(sum(amount) FILTER (score < 0.5 AND is_fraud = 1), 0) AS missed_amount,
       coalesce(sum(amount) FILTER (score >= 0.5 AND is_fraud = 0), 0) AS blocked_amount,
       coalesce(sum(amount) FILTER (score < 0.5 AND is_fraud = 0), 0) AS passed_amount
FROM priced GROUP BY model_name
"""

DAILY_REVIEW_QUEUE_SQL = """
WITH highest AS (
    SELECT model_name, scored_at::DATE AS score_date, transaction_id, max(score) AS score
    FROM deployed_scores WHERE score IS NOT NULL GROUP BY ALL
)
SELECT model_name, score_date,
       row_number() OVER (
           PARTITION BY model_name, score_date ORDER BY score DESC, transaction_id
       )::INT AS queue_rank,
       transaction_id, score
FROM highest QUALIFY queue_rank <= 10
"""

MODEL_AGREEMENT_SQL = f"""
WITH latest AS (SELECT * FROM deployed_scores WHERE score IS NOT NULL QUALIFY {_LATEST_PREDICTION_FILTER})
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS shared_transactions,
       avg(abs(a.score - b.score)) AS mean_abs_diff, max(abs(a.score - b.score)) AS max_abs_diff,
       count(*) FILTER ((a.score >= 0.5) <> (b.score >= 0.5)) AS decision_flips
FROM latest a JOIN latest b ON a.transaction_id = b.transaction_id AND a.model_name < b.model_name
GROUP BY ALL
"""
