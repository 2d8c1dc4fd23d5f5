-- uses: augmented_sales
SELECT * EXCLUDE (item_age, segment) FROM augmented_sales
