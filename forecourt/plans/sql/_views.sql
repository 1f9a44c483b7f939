WITH
-- The three listing tables in one, with NaN read as null. NaN is found by its text, because DuckDB
-- concludes from Parquet's column ranges, which leave NaN out, that isnan() is never true.
all_listings AS (
    SELECT * REPLACE (
        IF(model::TEXT LIKE '%nan', NULL, model) AS model,
        IF(body_type::TEXT LIKE '%nan', NULL, body_type) AS body_type,
        IF(fuel_type::TEXT LIKE '%nan', NULL, fuel_type) AS fuel_type,
        IF(gearbox::TEXT LIKE '%nan', NULL, gearbox) AS gearbox,
        IF(kilometer::TEXT LIKE '%nan', NULL, kilometer) AS kilometer,
        IF(v_0::TEXT LIKE '%nan', NULL, v_0) AS v_0, IF(v_1::TEXT LIKE '%nan', NULL, v_1) AS v_1,
        IF(v_2::TEXT LIKE '%nan', NULL, v_2) AS v_2, IF(v_3::TEXT LIKE '%nan', NULL, v_3) AS v_3,
        IF(v_4::TEXT LIKE '%nan', NULL, v_4) AS v_4, IF(v_5::TEXT LIKE '%nan', NULL, v_5) AS v_5,
        IF(v_6::TEXT LIKE '%nan', NULL, v_6) AS v_6, IF(v_7::TEXT LIKE '%nan', NULL, v_7) AS v_7,
        IF(v_8::TEXT LIKE '%nan', NULL, v_8) AS v_8, IF(v_9::TEXT LIKE '%nan', NULL, v_9) AS v_9,
        IF(v_10::TEXT LIKE '%nan', NULL, v_10) AS v_10, IF(v_11::TEXT LIKE '%nan', NULL, v_11) AS v_11,
        IF(v_12::TEXT LIKE '%nan', NULL, v_12) AS v_12, IF(v_13::TEXT LIKE '%nan', NULL, v_13) AS v_13,
        IF(v_14::TEXT LIKE '%nan', NULL, v_14) AS v_14
    )
    FROM (
        SELECT 'train' AS dataset, * FROM train_listings
        UNION ALL BY NAME SELECT 'score' AS dataset, * FROM score_listings
        UNION ALL BY NAME SELECT 'updates' AS dataset, * FROM listing_updates
    )
),
listings AS (SELECT * EXCLUDE (update_id, changed_at, arrived_at) FROM all_listings WHERE dataset <> 'updates'),
train AS (SELECT * EXCLUDE (dataset) FROM listings WHERE dataset = 'train'),
updates AS (SELECT * EXCLUDE (dataset) FROM all_listings WHERE dataset = 'updates'),
aged AS (SELECT *, creat_date // 10000 - reg_date // 10000 AS car_age FROM listings),
aged_train AS (SELECT * FROM aged WHERE dataset = 'train'),
aged_updates AS (SELECT DISTINCT *, creat_date // 10000 - reg_date // 10000 AS car_age FROM updates),
segment_labels AS (
    SELECT 'train' AS dataset, sale_id, segment_a AS segment FROM train_segments
    UNION ALL SELECT 'score', sale_id, segment_a FROM score_segments
),
segmented AS (SELECT * FROM aged LEFT JOIN segment_labels USING (dataset, sale_id)),
scheme_labels AS (
    SELECT sale_id, 'a' AS scheme, segment_a AS segment FROM train_segments WHERE segment_a IS NOT NULL
    UNION ALL SELECT sale_id, 'b', segment_b FROM train_segments WHERE segment_b IS NOT NULL
),

-- One row per listing and numeric column, the age included.
cells AS (
    SELECT dataset, sale_id, segment, sale_price AS price, column_name, x
    FROM (
        SELECT dataset, sale_id, segment, price AS sale_price,
            COLUMNS(* EXCLUDE (dataset, sale_id, segment, not_repaired_damage))::DOUBLE
        FROM segmented
    ) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (dataset, sale_id, segment, sale_price))))
),
train_cells AS (SELECT * FROM cells WHERE dataset = 'train'),
feature_cells AS (SELECT * FROM train_cells WHERE column_name <> 'price'),
measurement_cells AS (SELECT * FROM cells WHERE column_name IN ('power', 'kilometer') OR column_name ^@ 'v_'),
vehicle_cells AS (
    SELECT * FROM cells
    WHERE column_name NOT IN ('name', 'reg_date', 'creat_date', 'seller', 'offer_type', 'price', 'car_age')
),
column_stats AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (
        SELECT dataset, column_name, count(*) AS n_rows, count(x) AS n_values, count(DISTINCT x) AS n_distinct,
            avg(x) AS mean, stddev_samp(x) AS std, stddev_pop(x) AS population_std, var_samp(x) AS sample_variance,
            min(x) AS minimum, max(x) AS maximum,
            quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
        FROM cells GROUP BY ALL
    )
),
column_shapes AS (
    SELECT column_name,
        CASE WHEN count(x) < 3 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE skewness(deviation) END AS skew,
        CASE WHEN count(x) < 4 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE kurtosis(deviation) END AS excess_kurtosis
    FROM (
        SELECT column_name, x, IF(minimum < maximum, x - mean, NULL) AS deviation
        FROM train_cells JOIN column_stats USING (dataset, column_name)
    )
    GROUP BY ALL
),
train_stats AS (
    SELECT * EXCLUDE (dataset) FROM column_stats JOIN column_shapes USING (column_name) WHERE dataset = 'train'
),
plausible_ranges (column_name, low, high) AS (
    VALUES ('power', 0, 300), ('kilometer', 0, 30), ('price', 100, 100000), ('car_age', 0, 30)
),

-- Correlations between features, overall and within segments.
feature_pairs AS (
    SELECT a.column_name AS feature_a, b.column_name AS feature_b, regr_count(a.x, b.x)::BIGINT AS n_pairs,
        nullif(corr(a.x, b.x), 'NaN') AS r
    FROM feature_cells a JOIN feature_cells b USING (sale_id) GROUP BY ALL
),
segment_correlates AS (
    SELECT *, row_number() OVER (PARTITION BY segment, column_name ORDER BY round(abs(r), 9) DESC, feature) AS place
    FROM (
        SELECT a.segment, a.column_name, b.column_name AS feature, regr_count(a.x, b.x)::BIGINT AS n_pairs,
            nullif(corr(a.x, b.x), 'NaN') AS r
        FROM vehicle_cells a JOIN vehicle_cells b USING (dataset, sale_id)
        WHERE dataset = 'train' AND a.segment IS NOT NULL AND a.column_name <> b.column_name GROUP BY ALL
    )
    WHERE r IS NOT NULL QUALIFY place <= 10
),

-- The stages of the preparation.
brand_stats AS (
    SELECT brand, count(*) AS n_rows, avg(power) AS brand_power_mean, stddev_samp(power) AS brand_power_std,
        avg(kilometer) AS brand_km_mean, stddev_samp(kilometer) AS brand_km_std
    FROM train WHERE brand IS NOT NULL GROUP BY ALL
),
brand_features AS (
    SELECT brand AS brand_key,
        coalesce(brand_power_mean, (SELECT avg(power) FROM train)) AS brand_power_mean,
        coalesce(brand_power_std, (SELECT stddev_samp(power) FROM train)) AS brand_power_std,
        coalesce(brand_km_mean, (SELECT avg(kilometer) FROM train)) AS brand_km_mean,
        coalesce(brand_km_std, (SELECT stddev_samp(kilometer) FROM train)) AS brand_km_std
    FROM (SELECT DISTINCT brand FROM all_listings) LEFT JOIN brand_stats USING (brand)
),
featured AS (
    SELECT listings.* EXCLUDE (reg_date, creat_date),
        reg_date // 10000 AS reg_year, reg_date // 100 % 100 AS reg_month, reg_date % 100 AS reg_day,
        creat_date // 10000 AS creat_year, creat_date // 100 % 100 AS creat_month, creat_date % 100 AS creat_day,
        creat_year - reg_year AS car_age, 12 * car_age + creat_month - reg_month AS car_age_month,
        (creat_month <= 3)::BIGINT AS is_year_start, (creat_month >= 10)::BIGINT AS is_year_end,
        floor((reg_month - 1) / 3)::BIGINT + 1 AS reg_quarter,
        floor((creat_month - 1) / 3)::BIGINT + 1 AS creat_quarter,
        power / nullif(kilometer + 1, 0) AS power_per_km, kilometer / nullif(car_age + 1, 0) AS km_per_year,
        power / nullif(car_age + 1, 0) AS power_age_ratio,
        brand_features.* EXCLUDE (brand_key)
    FROM listings JOIN brand_features ON brand IS NOT DISTINCT FROM brand_key
),
preprocessed AS (
    SELECT * EXCLUDE (name, seller, offer_type)
        REPLACE (dense_rank() OVER (ORDER BY coalesce(not_repaired_damage, 'Unknown')) - 1 AS not_repaired_damage)
    FROM featured
),
clipped AS (
    SELECT * REPLACE (CASE WHEN power < 0 THEN 0 WHEN power > 600 THEN 600 ELSE power END AS power) FROM preprocessed
),
final AS (
    SELECT * REPLACE (
        coalesce(power / nullif(kilometer, 0), 0) AS power_per_km,
        coalesce(kilometer / nullif(car_age, 0), 0) AS km_per_year,
        coalesce(power / nullif(car_age, 0), 0) AS power_age_ratio
    )
    FROM clipped
),

-- Power and the ratios as first derived and as final, and how their statistics change.
changed_cells AS (
    SELECT dataset, a.price, a.power AS raw_power,
        unnest(['power', 'power_per_km', 'km_per_year', 'power_age_ratio']) AS column_name,
        unnest([a.power, a.power_per_km, a.km_per_year, a.power_age_ratio]) AS old_x,
        unnest([b.power, b.power_per_km, b.km_per_year, b.power_age_ratio]) AS new_x
    FROM featured a JOIN final b USING (dataset, sale_id)
),
changed_statistics AS (
    SELECT *, new_value - old_value AS delta, IF(old_value = 0, 0 * delta, 100 * delta / old_value) AS pct_change
    FROM (
        SELECT dataset, column_name,
            unnest(['count', 'mean', 'std', 'r_price', 'min', 'q1', 'median', 'q3', 'max']) AS statistic,
            unnest([count(old_x), avg(old_x), stddev_samp(old_x), nullif(corr(old_x, price), 'NaN')]
                || coalesce(quantile_cont(old_x, [0, 0.25, 0.5, 0.75, 1]), [])) AS old_value,
            unnest([count(new_x), avg(new_x), stddev_samp(new_x), nullif(corr(new_x, price), 'NaN')]
                || coalesce(quantile_cont(new_x, [0, 0.25, 0.5, 0.75, 1]), [])) AS new_value
        FROM changed_cells GROUP BY dataset, column_name
    )
),

-- Measurements in training standard deviations, and each listing's anchors as a point.
scaled_cells AS (
    SELECT dataset, sale_id, segment, column_name, IF(minimum = maximum, 0 * x, (x - mean) / population_std) AS z
    FROM measurement_cells JOIN train_stats USING (column_name)
),
anchor_cells AS (
    SELECT * REPLACE (coalesce(z, 0) AS z) FROM scaled_cells
    WHERE column_name IN ('power', 'kilometer', 'v_0', 'v_1', 'v_2', 'v_3')
),
anchor_points AS (
    SELECT dataset, sale_id, segment, list(z ORDER BY column_name) AS point FROM anchor_cells GROUP BY ALL
),

-- The seven nearest donors of every gap, found by comparing all pairs.
gaps AS (SELECT dataset, sale_id, segment, column_name FROM vehicle_cells WHERE x IS NULL),
donor_cells AS (
    SELECT sale_id AS donor_id, segment, column_name, x FROM vehicle_cells WHERE dataset = 'train' AND x IS NOT NULL
),
vehicle_points AS (SELECT dataset, sale_id, list(x ORDER BY column_name) AS point FROM vehicle_cells GROUP BY ALL),
nearest_donors AS (
    SELECT dataset, sale_id, column_name,
        unnest(min({'distance': distance, 'donor_id': donor_id, 'x': x}, 7), recursive := true)
    FROM (
        SELECT gaps.dataset, gaps.sale_id, column_name, donor_id, x,
            sqrt(list_avg([(pair[1] - pair[2]) * (pair[1] - pair[2])
                FOR pair IN list_zip(own.point, donor.point)])) AS distance
        FROM gaps JOIN vehicle_points own USING (dataset, sale_id) JOIN donor_cells USING (column_name)
        JOIN vehicle_points donor ON donor.dataset = 'train' AND donor.sale_id = donor_id
    )
    WHERE distance IS NOT NULL GROUP BY dataset, sale_id, column_name
),

-- Fills within segments.
segment_columns AS (
    SELECT segment, column_name, count(x) AS n_donors, (count(*) - count(x)) / count(*) AS missing_rate,
        avg(x) AS mean, median(x) AS median
    FROM vehicle_cells WHERE dataset = 'train' GROUP BY ALL
),
segment_distances AS (
    SELECT gaps.dataset, gaps.sale_id, gaps.column_name, donor.donor_id,
        avg((own.x - donor.x) * (own.x - donor.x)) AS distance
    FROM gaps JOIN segment_correlates USING (segment, column_name)
    JOIN vehicle_cells own ON own.dataset = gaps.dataset AND own.sale_id = gaps.sale_id AND own.column_name = feature
    JOIN donor_cells donor ON donor.segment = gaps.segment AND donor.column_name = feature
    WHERE own.x IS NOT NULL GROUP BY ALL
),
segment_fills AS (
    SELECT dataset, sale_id, column_name, segment, coalesce(n_donors, 0) AS n_donors, missing_rate,
        IF(n_donors >= 5, median, NULL) AS by_median,
        IF(n_donors >= 5, coalesce(neighbour_mean, IF(has_correlates, mean, median)), NULL) AS by_neighbours
    FROM gaps LEFT JOIN segment_columns USING (segment, column_name)
    LEFT JOIN (SELECT DISTINCT segment, column_name, true AS has_correlates FROM segment_correlates)
        USING (segment, column_name)
    LEFT JOIN (
        SELECT dataset, sale_id, column_name, list_avg(min_by(x, (distance, donor_id), 5)) AS neighbour_mean
        FROM segment_distances JOIN donor_cells USING (donor_id, column_name) GROUP BY dataset, sale_id, column_name
    ) USING (dataset, sale_id, column_name)
),
stated_damage AS (SELECT dataset, sale_id, segment, nullif(not_repaired_damage, '-') AS damage FROM segmented),
damage_fills AS (
    SELECT segment, sum(IF(damage IS NULL, n, 0)) / sum(n) AS missing_rate,
        CASE WHEN missing_rate = 1 THEN NULL WHEN missing_rate > 0.5 THEN 'Unknown'
            ELSE first(damage ORDER BY n DESC, damage) FILTER (damage IS NOT NULL) END AS filled_text
    FROM (SELECT segment, damage, count(*) AS n FROM stated_damage WHERE dataset = 'train' GROUP BY ALL)
    GROUP BY segment
),

-- The logs of outside models and searches.
predictions AS (
    SELECT DISTINCT sale_id, model_name, IF(prediction::TEXT LIKE '%nan', NULL, prediction) AS prediction
    FROM logged_predictions
),
model_errors AS (
    SELECT model_name, row_group, count(*) AS n_pairs, sqrt(avg((prediction - price) ** 2)) AS rmse,
        avg(abs(prediction - price)) AS mae, 1 - avg((prediction - price) ** 2) / nullif(var_pop(price), 0) AS r2
    FROM (
        SELECT model_name, prediction, price, unnest(['all', coalesce(segment::VARCHAR, 'none')]) AS row_group
        FROM predictions JOIN segmented USING (sale_id) WHERE prediction IS NOT NULL AND price IS NOT NULL
    )
    GROUP BY ALL
),
trials AS (SELECT * REPLACE (IF(rmse::TEXT LIKE '%nan', NULL, rmse) AS rmse) FROM tuning_trials)
