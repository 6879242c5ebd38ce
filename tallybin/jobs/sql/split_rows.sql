-- uses: weekly_features
SELECT *, CASE WHEN t + h <= 80 THEN 'train' WHEN t >= 80 AND t + h <= 106 THEN 'validation'
    WHEN t >= 106 AND t + h <= 157 THEN 'test' END AS split
FROM weekly_features
WHERE split IS NOT NULL
