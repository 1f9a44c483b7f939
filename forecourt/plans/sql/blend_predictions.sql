SELECT sale_id, count(prediction) AS n_models,
    sum(weight * prediction) / sum(weight) FILTER (prediction IS NOT NULL) AS blended_price
FROM (SELECT *, IF(model_name = 'deep_trees', 2, 1) AS weight FROM predictions) GROUP BY sale_id
