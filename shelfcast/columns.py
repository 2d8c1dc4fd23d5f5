"""Key and feature column names shared by preprocessing, training and scoring."""

SHOP_ITEM_KEY = ["shop_id", "item_id"]
MONTH_KEY = ["year_month_date", *SHOP_ITEM_KEY]
FORECAST_KEY = ["date", *SHOP_ITEM_KEY]

LAG_FEATURES = [
    "monthly_items_lag_1",
    "monthly_items_lag_12",
    "rolling_mean_3",
    "rolling_mean_6",
    "rolling_std_3",
    "rolling_std_6",
    "trend_3",
]

# Maps each average monthly demand feature to its grouping columns.
GROUP_AVERAGES = {
    "group_avg_region_category": ["general_category", "macro_region", "device"],
    "group_avg_category_age": ["general_category", "item_age"],
    "group_avg_segment_age": ["segment", "item_age"],
}

# Model inputs: the two ids, six categorical features and eleven numeric features.
ATTRIBUTES = ["segment", "macro_region", "general_category", "device", "item_age"]
CATEGORICAL_FEATURES = ["month", *ATTRIBUTES]
NUMERIC_FEATURES = ["avg_price", *LAG_FEATURES, *GROUP_AVERAGES]
PREDICTORS = [*SHOP_ITEM_KEY, *CATEGORICAL_FEATURES, *NUMERIC_FEATURES]

# Grouping columns and numeric features for outlier detection on daily sales.
OUTLIER_GROUP = ["general_category", "macro_region"]
OUTLIER_MEASURES = ["item_price", "item_cnt_day"]
