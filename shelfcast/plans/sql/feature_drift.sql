-- uses: monthly_features, scoring_features
WITH sides AS (
    SELECT *, true AS trained FROM monthly_features
    UNION ALL BY NAME
    SELECT *, false AS trained FROM scoring_features
), measures AS (
    SELECT trained, feature, round(number, 6) AS number
    FROM sides UNPIVOT INCLUDE NULLS (
        number FOR feature IN (COLUMNS('avg_price|_lag_|rolling_|trend_|group_avg_'))
    )
), ranked AS (
    SELECT
        feature,
        number,
        count(*) OVER (PARTITION BY feature ORDER BY number) AS reached,
        count(*) OVER (PARTITION BY feature) AS total
    FROM measures
    WHERE trained AND number IS NOT NULL
), cuts AS (
    SELECT feature, min(number) AS cut
    FROM ranked, range(1, 10) AS tenths (tenth)
    WHERE reached * 10 >= total * tenth
    GROUP BY feature, tenth
), binned AS (
    SELECT trained, feature, if(number IS NULL, NULL, (
        SELECT count(*) FROM cuts WHERE cuts.feature = measures.feature AND cut < number
    ))::VARCHAR AS bin
    FROM measures
    UNION ALL
    SELECT trained, feature, bin
    FROM sides UNPIVOT INCLUDE NULLS (
        bin FOR feature IN (segment, macro_region, general_category, device, item_age)
    )
), shares AS (
    SELECT
        feature,
        greatest(count(*) FILTER (trained) / (SELECT count(*) FROM monthly_features), 1e-4) AS t,
        greatest(count(*) FILTER (NOT trained) / (SELECT count(*) FROM scoring_features), 1e-4) AS s
    FROM binned
    WHERE (SELECT count(DISTINCT trained) FROM sides) = 2
    GROUP BY feature, bin
)
SELECT feature, count(*) AS bins, sum((s - t) * ln(s / t)) AS psi
FROM shares
GROUP BY feature
