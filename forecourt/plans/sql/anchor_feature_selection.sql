SELECT feature_a AS feature, feature_a IN ('power', 'kilometer', 'v_0', 'v_1', 'v_2', 'v_3') AS is_anchor,
    IF(r IS NULL, NULL, feature_b) AS best_anchor, r, is_anchor OR coalesce(abs(r) > 0.1, false) AS is_selected
FROM feature_pairs WHERE feature_b IN ('power', 'kilometer', 'v_0', 'v_1', 'v_2', 'v_3') AND feature_a <> feature_b
QUALIFY row_number() OVER (PARTITION BY feature_a ORDER BY round(abs(r), 9) DESC NULLS LAST, feature_b) = 1
