WITH topic AS (
    SELECT 'db' AS src, value, min(seq) AS seq FROM db_changes WHERE value IS NOT NULL GROUP BY value
    UNION ALL
    SELECT 'dim' AS src, value, min(seq) AS seq FROM dim_changes WHERE value IS NOT NULL GROUP BY value
    UNION ALL
    SELECT 'rule' AS src, value, min(seq) AS seq FROM rule_changes WHERE value IS NOT NULL GROUP BY value
), ev AS (
    SELECT src, seq, CASE WHEN json_valid(value) AND ltrim(value) LIKE '{%' AND rtrim(value) LIKE '%}'
                          THEN value::JSON END AS j
    FROM topic
), ch AS (
    SELECT src, seq, j->>'$.source.table' AS table_name, j->>'$.op' AS op,
           TRY_CAST(j->>'$.ts_ms' AS BIGINT) AS ts_ms,
           CASE WHEN json_type(j->'$.before') = 'OBJECT' THEN CAST(j->'$.before' AS MAP(VARCHAR, VARCHAR)) END AS before,
           CASE WHEN json_type(j->'$.after') = 'OBJECT' THEN CAST(j->'$.after' AS MAP(VARCHAR, VARCHAR)) END AS after
    FROM ev
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND j->>'$.op' IN ('r', 'c', 'u', 'd')
), dic AS (
    SELECT dic_code, dic_name FROM (
        SELECT CASE WHEN op = 'd' THEN before['dic_code'] ELSE after['dic_code'] END AS dic_code, op,
               after['dic_name'] AS dic_name,
               row_number() OVER (PARTITION BY CASE WHEN op = 'd' THEN before['dic_code'] ELSE after['dic_code'] END
                                  ORDER BY ts_ms DESC, seq DESC) AS rn
        FROM ch WHERE src = 'dim' AND table_name = 'base_dic')
    WHERE rn = 1 AND op <> 'd' AND dic_code IS NOT NULL
), ins AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, TRY_CAST(after[CASE WHEN table_name IN ('order_detail_activity', 'order_detail_coupon') THEN 'order_detail_id' ELSE 'id' END] AS BIGINT)
                                 ORDER BY ts_ms DESC, seq DESC) AS rn
    FROM ch WHERE src = 'db' AND op = 'c'
      AND table_name IN ('order_detail', 'order_info', 'order_detail_activity', 'order_detail_coupon')
), det AS (
    SELECT TRY_CAST(od.after['id'] AS BIGINT) AS id, TRY_CAST(od.after['order_id'] AS BIGINT) AS order_id,
           TRY_CAST(oi.after['user_id'] AS BIGINT) AS user_id, TRY_CAST(od.after['sku_id'] AS BIGINT) AS sku_id,
           od.after['sku_name'] AS sku_name, TRY_CAST(oi.after['province_id'] AS BIGINT) AS province_id,
           TRY_CAST(oa.after['activity_id'] AS BIGINT) AS activity_id,
           TRY_CAST(oa.after['activity_rule_id'] AS BIGINT) AS activity_rule_id,
           TRY_CAST(oc.after['coupon_id'] AS BIGINT) AS coupon_id,
           TRY_CAST(od.after['sku_num'] AS INTEGER) AS sku_num,
           CAST(TRY_CAST(od.after['sku_num'] AS DECIMAL(16,2)) * TRY_CAST(od.after['order_price'] AS DECIMAL(16,2)) AS DECIMAL(16,4)) AS split_original_amount,
           TRY_CAST(od.after['split_activity_amount'] AS DECIMAL(16,2)) AS split_activity_amount,
           TRY_CAST(od.after['split_coupon_amount'] AS DECIMAL(16,2)) AS split_coupon_amount,
           TRY_CAST(od.after['split_total_amount'] AS DECIMAL(16,2)) AS split_total_amount,
           od.ts_ms
    FROM (SELECT * FROM ins WHERE table_name = 'order_detail' AND rn = 1) od
    JOIN (SELECT * FROM ins WHERE table_name = 'order_info' AND rn = 1) oi
      ON TRY_CAST(oi.after['id'] AS BIGINT) = TRY_CAST(od.after['order_id'] AS BIGINT)
    LEFT JOIN (SELECT * FROM ins WHERE table_name = 'order_detail_activity' AND rn = 1) oa
      ON TRY_CAST(oa.after['order_detail_id'] AS BIGINT) = TRY_CAST(od.after['id'] AS BIGINT)
    LEFT JOIN (SELECT * FROM ins WHERE table_name = 'order_detail_coupon' AND rn = 1) oc
      ON TRY_CAST(oc.after['order_detail_id'] AS BIGINT) = TRY_CAST(od.after['id'] AS BIGINT)
    WHERE TRY_CAST(od.after['id'] AS BIGINT) IS NOT NULL
)

, rule_ev AS (
    SELECT CASE table_name WHEN 'table_process_dim' THEN 'dim' ELSE 'dwd' END AS kind, op, ts_ms, seq,
           CASE WHEN op = 'd' THEN before ELSE after END AS img
    FROM ch WHERE src = 'rule' AND table_name IN ('table_process_dim', 'table_process_dwd')
), rule_k AS (
    SELECT kind, op, ts_ms, seq, img['source_table'] AS source_table,
           CASE WHEN kind = 'dwd' THEN img['source_type'] END AS source_type, img['sink_table'] AS sink_table,
           img['sink_columns'] AS sink_columns, CASE WHEN kind = 'dim' THEN img['sink_row_key'] END AS sink_row_key
    FROM rule_ev
), dim_rules AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY kind, source_table, source_type ORDER BY ts_ms DESC, seq DESC) AS rn
        FROM rule_k WHERE kind = 'dim')
    WHERE rn = 1 AND op <> 'd'
), k AS (
    SELECT r.sink_table, r.sink_columns, c.op, c.ts_ms, c.seq,
           CASE WHEN c.op = 'd' THEN c.before ELSE c.after END AS img,
           (CASE WHEN c.op = 'd' THEN c.before ELSE c.after END)[r.sink_row_key] AS row_key
    FROM ch c JOIN dim_rules r ON c.table_name = r.source_table
    WHERE c.src IN ('dim', 'db')
), kp AS (
    SELECT *, row_number() OVER (PARTITION BY sink_table, row_key ORDER BY ts_ms, seq) AS pos
    FROM k WHERE row_key IS NOT NULL
), last AS (
    SELECT sink_table, row_key, max(pos) FILTER (WHERE op = 'd') AS last_del, arg_max(op, pos) AS last_op
    FROM kp GROUP BY 1, 2
), cells AS (
    SELECT sink_table, row_key, pos, e.key AS col, e.value AS val, sink_columns
    FROM (SELECT *, unnest(map_entries(img)) AS e FROM kp WHERE op <> 'd')
), cur AS (
    SELECT c.sink_table, c.row_key, c.col, arg_max(c.val, c.pos) AS val
    FROM cells c JOIN last l USING (sink_table, row_key)
    WHERE l.last_op <> 'd' AND c.val IS NOT NULL AND c.pos > coalesce(l.last_del, 0)
      AND list_contains(string_split(c.sink_columns, ','), c.col)
    GROUP BY 1, 2, 3
), dims AS (
    SELECT sink_table, row_key, map_from_entries(list({'k': col, 'v': val})) AS cells
    FROM cur GROUP BY 1, 2
)
-- Row count and sorted cell names per dimension table.
, names AS (SELECT sink_table, list_sort(list(DISTINCT col)) AS columns FROM cur GROUP BY 1)
SELECT d.sink_table, count(*) AS row_count, any_value(n.columns) AS columns
FROM dims d JOIN names n USING (sink_table) GROUP BY 1
