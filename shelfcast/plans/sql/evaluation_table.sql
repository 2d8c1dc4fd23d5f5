SELECT
    id, category_id, mape, sqrt(if(mse >= 0, mse, NULL)) AS rmse, mae, bias, samples, model_id,
    training_start_date, training_end_date, test_start_date, test_end_date, last_retrain_date
FROM past_evaluations
ORDER BY category_id NULLS LAST
