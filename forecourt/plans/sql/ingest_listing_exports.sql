WITH lines AS (
    SELECT DISTINCT file_id, line_no, regexp_replace(line, '\r$', '') AS text FROM export_lines WHERE text <> ''
),
headers AS (
    SELECT file_id, IF(contains(text, ' '), ' ', ',') AS separator, string_split(text, separator) AS names
    FROM lines WHERE line_no = 1
),
records AS (
    SELECT file_id, line_no, names, string_split(text, separator) AS fields
    FROM lines LEFT JOIN headers USING (file_id) WHERE line_no > 1
),
checked AS (
    SELECT file_id, line_no, map(list(name), list(nullif(field, ''))) AS by_name,
        bool_and(CASE
            WHEN field = '' THEN true
            WHEN name IN ('sale_id', 'name', 'reg_date', 'brand', 'power', 'region_code', 'seller', 'offer_type',
                'creat_date', 'price')
                THEN regexp_full_match(field, '-?\d+') AND try_cast(field AS BIGINT) IS NOT NULL
            WHEN regexp_full_match(name, 'model|body_type|fuel_type|gearbox|kilometer|v_(\d|1[0-4])')
                THEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    AND coalesce(isfinite(try_cast(field AS DOUBLE)), false)
            ELSE true END) AS all_fit
    FROM (SELECT file_id, line_no, unnest(names) AS name, unnest(fields) AS field
        FROM records WHERE len(names) = len(fields))
    GROUP BY file_id, line_no
),
judged AS (
    SELECT file_id, line_no,
        CASE WHEN all_fit IS NULL THEN 'bad_width' WHEN all_fit AND by_name['sale_id'] IS NOT NULL THEN 'ok'
            ELSE 'bad_value' END AS status,
        IF(status = 'ok', by_name, NULL) AS record
    FROM records LEFT JOIN checked USING (file_id, line_no)
)
SELECT file_id, line_no, status,
    record['sale_id']::BIGINT AS sale_id, record['name']::BIGINT AS name,
    record['reg_date']::BIGINT AS reg_date, record['model']::DOUBLE AS model,
    record['brand']::BIGINT AS brand, record['body_type']::DOUBLE AS body_type,
    record['fuel_type']::DOUBLE AS fuel_type, record['gearbox']::DOUBLE AS gearbox,
    record['power']::BIGINT AS power, record['kilometer']::DOUBLE AS kilometer,
    record['not_repaired_damage'] AS not_repaired_damage, record['region_code']::BIGINT AS region_code,
    record['seller']::BIGINT AS seller, record['offer_type']::BIGINT AS offer_type,
    record['creat_date']::BIGINT AS creat_date, record['price']::BIGINT AS price,
    record['v_0']::DOUBLE AS v_0, record['v_1']::DOUBLE AS v_1,
    record['v_2']::DOUBLE AS v_2, record['v_3']::DOUBLE AS v_3,
    record['v_4']::DOUBLE AS v_4, record['v_5']::DOUBLE AS v_5,
    record['v_6']::DOUBLE AS v_6, record['v_7']::DOUBLE AS v_7,
    record['v_8']::DOUBLE AS v_8, record['v_9']::DOUBLE AS v_9,
    record['v_10']::DOUBLE AS v_10, record['v_11']::DOUBLE AS v_11,
    record['v_12']::DOUBLE AS v_12, record['v_13']::DOUBLE AS v_13,
    record['v_14']::DOUBLE AS v_14
FROM judged
