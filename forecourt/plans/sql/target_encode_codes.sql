WITH
folded AS (SELECT *, IF(dataset = 'train', (sale_id % 5 + 5) % 5, NULL) AS fold FROM listings),
sources AS (
    SELECT served.fold, source.model, source.region_code, source.price
    FROM (SELECT DISTINCT fold FROM folded) served
    JOIN folded source ON source.fold IS DISTINCT FROM served.fold
    WHERE source.dataset = 'train' AND source.price IS NOT NULL
),
priors AS (SELECT fold, avg(price) AS prior_price FROM sources GROUP BY ALL),
by_model AS (SELECT fold, model, count(*) AS n, sum(price) AS total FROM sources GROUP BY ALL),
by_region AS (SELECT fold, region_code, count(*) AS n, sum(price) AS total FROM sources GROUP BY ALL)
SELECT dataset, sale_id, f.fold, prior_price,
    (coalesce(m.total, 0) + 10 * prior_price) / (coalesce(m.n, 0) + 10) AS model_target,
    (coalesce(r.total, 0) + 10 * prior_price) / (coalesce(r.n, 0) + 10) AS region_code_target
FROM folded f
LEFT JOIN priors p ON p.fold IS NOT DISTINCT FROM f.fold
LEFT JOIN by_model m ON m.fold IS NOT DISTINCT FROM f.fold AND m.model = f.model
LEFT JOIN by_region r ON r.fold IS NOT DISTINCT FROM f.fold AND r.region_code = f.region_code
