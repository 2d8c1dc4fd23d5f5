-- uses: evaluation_table
SELECT
    avg(mape) FILTER (isfinite(mape)) AS avg_mape,
    avg(rmse) FILTER (isfinite(rmse)) AS avg_rmse,
    avg(mae) FILTER (isfinite(mae)) AS avg_mae,
    make_timestamp(epoch_us(min(training_start_date)))::DATE AS train_start,
    make_timestamp(epoch_us(max(training_end_date)))::DATE AS train_end,
    make_timestamp(epoch_us(min(test_start_date)))::DATE AS test_start,
    make_timestamp(epoch_us(max(test_end_date)))::DATE AS test_end,
    make_timestamp(epoch_us(max(last_retrain_date)))::DATE AS last_retrain
FROM evaluation_table
