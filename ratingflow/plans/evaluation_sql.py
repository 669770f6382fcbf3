"""DuckDB reference queries for the exact (non-approximate) results of `ratingflow.plans.evaluation`."""

ATTACHED_PREDICTIONS = """
    SELECT scorer, review_id, item_id, user_id, rating, prediction
    FROM outside_scores JOIN reviews USING (review_id) WHERE isfinite(prediction) AND isfinite(rating)
    QUALIFY row_number() OVER (PARTITION BY scorer, review_id ORDER BY scored_at DESC, prediction DESC) = 1"""

_ERRORS = f"(SELECT *, abs(rating - prediction) AS miss FROM ({ATTACHED_PREDICTIONS}))"

# For integer degrees of freedom, the Student's t CDF is a finite series (Abramowitz and Stegun, 26.7.3 and 26.7.4).
SCORER_METRICS = f"""
    WITH measured AS (
        SELECT scorer, count(*) AS n, avg(miss) AS mae, sqrt(avg(miss * miss)) AS rmse,
               CASE WHEN min(rating) < max(rating) AND min(prediction) < max(prediction)
                    THEN greatest(-1, least(1, corr(rating, prediction))) END AS pearson_r
        FROM {_ERRORS} GROUP BY scorer)
    SELECT *, if(n < 3, NULL, round(greatest(0 * pearson_r, 1 - (n % 2) * asin(abs(pearson_r)) * 2 / pi()
        - abs(pearson_r) * coalesce(list_sum(list_transform(range(n % 2, n - 3, 2), lambda twice:
            exp(lgamma((twice + 1) / 2) - lgamma(twice / 2 + 1)) / sqrt(pi())
            * pow(1 - pearson_r * pearson_r, twice / 2))), 0)), 5)) AS p_value
    FROM measured"""

ERROR_BY_SEGMENT = f"""
    WITH scored AS (
        SELECT *, (SELECT count(*) FROM reviews WHERE reviews.user_id = e.user_id) AS user_rows,
               (SELECT count(*) FROM reviews WHERE reviews.item_id = e.item_id) AS item_rows,
               [0, 1, 2, 5, 20, 100] AS bands
        FROM {_ERRORS} e)
    SELECT scorer, dimension, segment, count(*) AS n, avg(miss) AS mae, sqrt(avg(miss * miss)) AS rmse,
           avg(prediction) AS mean_prediction
    FROM (SELECT *, 'rating' AS dimension, floor(rating)::BIGINT AS segment FROM scored
          UNION ALL SELECT *, 'user_reviews', list_max(list_filter(bands, lambda b: b <= user_rows)) FROM scored
          UNION ALL SELECT *, 'item_reviews', list_max(list_filter(bands, lambda b: b <= item_rows)) FROM scored)
    GROUP BY scorer, dimension, segment"""

SCORER_COMPARISON = f"""
    WITH scored AS {_ERRORS}
    SELECT a.scorer AS scorer_a, b.scorer AS scorer_b, count(*) AS n, avg(a.miss) AS mae_a, avg(b.miss) AS mae_b,
           count(*) FILTER (WHERE b.miss - a.miss > 1e-9) AS a_better,
           count(*) FILTER (WHERE a.miss - b.miss > 1e-9) AS b_better,
           stddev_samp(a.miss - b.miss) / sqrt(count(*)) AS std_error
    FROM scored a JOIN scored b ON a.review_id = b.review_id AND a.scorer < b.scorer GROUP BY a.scorer, b.scorer"""

WRITTEN_PREDICTIONS = f"""
    SELECT 'result_' || scorer || '.csv' AS output_name, rating AS "real", prediction AS predict
    FROM ({ATTACHED_PREDICTIONS})"""

_EPOCHS = "(SELECT * FROM training_log QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) = 1)"

WRITTEN_HISTORY = f"""
    SELECT run_id, epoch, 'history_' || emb_size || '_' || batch_size || '.csv' AS output_name, loss,
           rmse AS root_mean_squared_error, mae AS mean_absolute_error, val_loss,
           val_rmse AS val_root_mean_squared_error, val_mae AS val_mean_absolute_error
    FROM {_EPOCHS}"""

_EARLY_STOPPING_RESULTS = f"""(
    WITH losses AS (SELECT *, if(isfinite(val_loss), val_loss, NULL) AS finite_loss FROM {_EPOCHS}),
    marked AS (
        SELECT *, finite_loss IS NOT NULL AND coalesce(finite_loss < min(finite_loss) OVER (
            PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS improves
        FROM losses),
    tired AS (
        SELECT *, sum((NOT improves)::INT) OVER (PARTITION BY run_id ORDER BY epoch ROWS 9 PRECEDING) = 10 AS gives_up
        FROM marked),
    stops AS (
        SELECT run_id, bool_or(gives_up) AS stopped_early,
               coalesce(min(epoch) FILTER (WHERE gives_up), max(epoch)) AS stop_epoch
        FROM tired GROUP BY run_id)
    SELECT run_id, stopped_early, stop_epoch, max(epoch) FILTER (WHERE improves) AS best_epoch,
           min(finite_loss) AS best_val_loss, max(finite_loss) FILTER (WHERE epoch = stop_epoch) AS kept_val_loss,
           arg_max(emb_size, epoch) AS emb_size, arg_max(batch_size, epoch) AS batch_size
    FROM marked JOIN stops USING (run_id) WHERE epoch <= stop_epoch GROUP BY run_id, stopped_early, stop_epoch)"""

STOPPING_POINTS = (
    f"SELECT * EXCLUDE (emb_size, batch_size) FROM {_EARLY_STOPPING_RESULTS}"
)

RUN_SETTINGS_COMPARISON = f"""
    SELECT emb_size, batch_size, count(*) AS n_runs, count(*) FILTER (WHERE stopped_early) AS n_stopped_early,
           count(*) - count(kept_val_loss) AS n_failed, avg(stop_epoch) AS mean_stop_epoch,
           avg(kept_val_loss) AS mean_val_loss,
           first(run_id ORDER BY kept_val_loss, run_id) FILTER (WHERE kept_val_loss IS NOT NULL) AS best_run_id
    FROM {_EARLY_STOPPING_RESULTS} GROUP BY emb_size, batch_size"""
