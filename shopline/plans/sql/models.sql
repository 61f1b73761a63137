-- DuckDB definitions of the staging, mart and event models, written
-- independently of the Spark code to cross-check it. Each report file is a
-- SELECT over these named models; raw tables are views under their own names.
clean_customers AS (
    SELECT *,
        CASE WHEN trim(customer_id, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(customer_id, ' ') END AS k
    FROM customers_raw
),
latest_customers AS (
    SELECT * FROM clean_customers
    QUALIFY row_number() OVER (PARTITION BY k ORDER BY loaded_at DESC, source_file DESC,
        customer_id ASC NULLS FIRST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, email ASC NULLS FIRST,
        city ASC NULLS FIRST, country ASC NULLS FIRST, segment ASC NULLS FIRST, signup_date ASC NULLS FIRST,
        marketing_opt_in ASC NULLS FIRST) = 1
),
stg_customers AS (
    SELECT
        k AS customer_id,
        array_to_string(list_transform(range(1, length(fn) + 1),
            lambda i: CASE WHEN i = 1 OR NOT regexp_matches(lower(fn)[i - 1], '[\p{L}\p{N}\p{M}'']')
                 THEN upper(lower(fn)[i]) ELSE lower(fn)[i] END), '') AS first_name,
        array_to_string(list_transform(range(1, length(ln) + 1),
            lambda i: CASE WHEN i = 1 OR NOT regexp_matches(lower(ln)[i - 1], '[\p{L}\p{N}\p{M}'']')
                 THEN upper(lower(ln)[i]) ELSE lower(ln)[i] END), '') AS last_name,
        lower(em) AS email,
        array_to_string(list_transform(range(1, length(ci) + 1),
            lambda i: CASE WHEN i = 1 OR NOT regexp_matches(lower(ci)[i - 1], '[\p{L}\p{N}\p{M}'']')
                 THEN upper(lower(ci)[i]) ELSE lower(ci)[i] END), '') AS city,
        upper(co) AS country,
        sg AS customer_segment,
        CASE WHEN regexp_full_match(sd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(sd AS DATE) END AS signup_date,
        CASE WHEN lower(mo) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
             WHEN lower(mo) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS marketing_opt_in,
        regexp_full_match(lower(em), '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}') AS is_valid_email,
        loaded_at,
        source_file
    FROM (
        SELECT *,
            CASE WHEN trim(first_name, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(first_name, ' ') END AS fn,
            CASE WHEN trim(last_name, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(last_name, ' ') END AS ln,
            CASE WHEN trim(email, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(email, ' ') END AS em,
            CASE WHEN trim(city, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(city, ' ') END AS ci,
            CASE WHEN trim(country, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(country, ' ') END AS co,
            CASE WHEN trim(segment, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(segment, ' ') END AS sg,
            CASE WHEN trim(signup_date, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(signup_date, ' ') END AS sd,
            CASE WHEN trim(marketing_opt_in, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(marketing_opt_in, ' ') END AS mo
        FROM latest_customers
    )
),
latest_products AS (
    SELECT * FROM (
        SELECT *,
            CASE WHEN trim(product_id, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(product_id, ' ') END AS k
        FROM products_raw
    )
    QUALIFY row_number() OVER (PARTITION BY k ORDER BY loaded_at DESC, source_file DESC,
        product_id ASC NULLS FIRST, sku ASC NULLS FIRST, product_name ASC NULLS FIRST, category ASC NULLS FIRST,
        brand ASC NULLS FIRST, unit_price ASC NULLS FIRST, active_flag ASC NULLS FIRST) = 1
),
stg_products AS (
    SELECT
        k AS product_id,
        upper(CASE WHEN trim(sku, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(sku, ' ') END) AS sku,
        CASE WHEN trim(product_name, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(product_name, ' ') END AS product_name,
        CASE WHEN trim(category, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(category, ' ') END AS category,
        CASE WHEN trim(brand, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(brand, ' ') END AS brand,
        CASE WHEN regexp_full_match(trim(unit_price, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN try_cast(trim(unit_price, ' ') AS DECIMAL(10, 2)) END AS unit_price,
        CASE WHEN lower(trim(active_flag, ' ')) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
             WHEN lower(trim(active_flag, ' ')) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS active_flag,
        loaded_at,
        source_file
    FROM latest_products
),
latest_orders AS (
    SELECT * FROM (
        SELECT *,
            CASE WHEN trim(order_id, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(order_id, ' ') END AS k
        FROM orders_raw
    )
    QUALIFY row_number() OVER (PARTITION BY k ORDER BY loaded_at DESC, source_file DESC,
        order_id ASC NULLS FIRST, customer_id ASC NULLS FIRST, order_date ASC NULLS FIRST, status ASC NULLS FIRST,
        payment_method ASC NULLS FIRST, shipping_city ASC NULLS FIRST, discount_amount ASC NULLS FIRST) = 1
),
stg_orders AS (
    SELECT
        k AS order_id,
        CASE WHEN trim(customer_id, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(customer_id, ' ') END AS customer_id,
        CASE WHEN regexp_full_match(trim(order_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(trim(order_date, ' ') AS DATE) END AS order_date,
        lower(CASE WHEN trim(status, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(status, ' ') END) AS status,
        lower(CASE WHEN trim(payment_method, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(payment_method, ' ') END) AS payment_method,
        array_to_string(list_transform(range(1, length(sc) + 1),
            lambda i: CASE WHEN i = 1 OR NOT regexp_matches(lower(sc)[i - 1], '[\p{L}\p{N}\p{M}'']')
                 THEN upper(lower(sc)[i]) ELSE lower(sc)[i] END), '') AS shipping_city,
        coalesce(CASE WHEN regexp_full_match(trim(discount_amount, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN try_cast(trim(discount_amount, ' ') AS DECIMAL(10, 2)) END, 0.00::DECIMAL(10, 2)) AS discount_amount,
        loaded_at,
        source_file
    FROM (
        SELECT *,
            CASE WHEN trim(shipping_city, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(shipping_city, ' ') END AS sc
        FROM latest_orders
    )
),
latest_items AS (
    SELECT * FROM (
        SELECT *,
            CASE WHEN trim(order_item_id, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(order_item_id, ' ') END AS k
        FROM order_items_raw
    )
    QUALIFY row_number() OVER (PARTITION BY k ORDER BY loaded_at DESC, source_file DESC,
        order_item_id ASC NULLS FIRST, order_id ASC NULLS FIRST, product_id ASC NULLS FIRST,
        quantity ASC NULLS FIRST, unit_price ASC NULLS FIRST) = 1
),
stg_order_items AS (
    SELECT order_item_id, order_id, product_id, quantity, unit_price,
        CAST(quantity * unit_price AS DECIMAL(38, 2)) AS gross_item_amount, loaded_at, source_file
    FROM (
        SELECT
            k AS order_item_id,
            CASE WHEN trim(order_id, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(order_id, ' ') END AS order_id,
            CASE WHEN trim(product_id, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(product_id, ' ') END AS product_id,
            CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
                 THEN try_cast(trim(quantity, ' ') AS DECIMAL(38, 0)) END AS quantity,
            CASE WHEN regexp_full_match(trim(unit_price, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
                 THEN try_cast(trim(unit_price, ' ') AS DECIMAL(10, 2)) END AS unit_price,
            loaded_at,
            source_file
        FROM latest_items
    )
),
dim_customers AS (
    SELECT customer_id, first_name, last_name, email, city, country, customer_segment, signup_date,
        marketing_opt_in, is_valid_email
    FROM stg_customers
),
dim_products AS (
    SELECT product_id, sku, product_name, category, brand, unit_price, active_flag FROM stg_products
),
fact_order_items AS (
    SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price, i.gross_item_amount,
        p.category, p.brand, p.product_name
    FROM stg_order_items i LEFT JOIN stg_products p ON i.product_id = p.product_id
),
order_item_rollup AS (
    SELECT order_id,
        count(*) AS order_item_rows,
        CAST(coalesce(sum(quantity), 0) AS DECIMAL(38, 0)) AS total_quantity,
        CAST(coalesce(sum(gross_item_amount), 0) AS DECIMAL(38, 2)) AS gross_order_amount
    FROM stg_order_items
    GROUP BY order_id
),
fact_orders AS (
    SELECT o.order_id, o.customer_id, o.order_date, o.status, o.payment_method, o.shipping_city,
        c.customer_segment,
        CAST(coalesce(r.order_item_rows, 0) AS BIGINT) AS order_item_rows,
        CAST(coalesce(r.total_quantity, 0) AS DECIMAL(38, 0)) AS total_quantity,
        CAST(coalesce(r.gross_order_amount, 0) AS DECIMAL(38, 2)) AS gross_order_amount,
        o.discount_amount,
        CAST(greatest(coalesce(r.gross_order_amount, 0) - o.discount_amount, 0) AS DECIMAL(38, 2)) AS net_order_amount
    FROM stg_orders o
    LEFT JOIN order_item_rollup r ON o.order_id = r.order_id
    LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
),
completed_orders AS (
    SELECT * FROM fact_orders WHERE status IS NOT NULL AND status NOT IN ('cancelled', 'returned')
),
revenue_by_day AS (
    SELECT order_date,
        count(*) AS order_count,
        CAST(sum(net_order_amount) AS DECIMAL(38, 2)) AS revenue,
        CAST(CAST((2 * CAST(sum(net_order_amount) * 100 AS HUGEINT) * 10000 + count(*)) // (2 * count(*)) AS DECIMAL(38, 0))
            * 0.000001 AS DECIMAL(38, 6)) AS average_order_value
    FROM completed_orders
    GROUP BY order_date
),
event_fields AS (
    SELECT
        CASE WHEN json_valid(event_payload) AND json_type(event_payload) = 'OBJECT' THEN event_payload END AS doc,
        event_payload, loaded_at, source_file
    FROM events_raw
),
stg_events AS (
    SELECT
        json_extract_string(doc, '$."event_id"') AS event_id,
        CASE WHEN regexp_full_match(json_extract_string(doc, '$."event_timestamp"'),
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
             THEN try_cast(left(regexp_replace(regexp_replace(json_extract_string(doc, '$."event_timestamp"'),
                 '(Z|[+-][0-9]{2}:[0-9]{2})$', ''), 'T', ' '), 26) AS TIMESTAMP) END AS event_timestamp,
        json_extract_string(doc, '$."customer_id"') AS customer_id,
        json_extract_string(doc, '$."session_id"') AS session_id,
        json_extract_string(doc, '$."event_type"') AS event_type,
        json_extract_string(doc, '$."page"') AS page,
        json_extract_string(doc, '$."product_id"') AS product_id,
        json_extract_string(doc, '$."order_id"') AS order_id,
        json_extract_string(doc, '$."device"') AS device,
        CASE WHEN json_type(doc, '$."context"') = 'OBJECT' THEN json_extract_string(doc, '$."context"."utm_source"') END AS utm_source,
        CASE WHEN json_type(doc, '$."context"') = 'OBJECT' THEN json_extract_string(doc, '$."context"."campaign"') END AS campaign,
        event_payload AS raw_event_payload,
        loaded_at,
        source_file
    FROM event_fields
),
stg_event_items AS (
    SELECT event_id, customer_id, event_type, CAST(idx AS BIGINT) AS item_index,
        json_extract_string(element, '$."product_id"') AS product_id,
        CASE WHEN regexp_full_match(trim(json_extract_string(element, '$."quantity"')), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN try_cast(trim(json_extract_string(element, '$."quantity"')) AS DECIMAL(38, 0)) END AS quantity,
        CASE WHEN regexp_full_match(trim(json_extract_string(element, '$."unit_price"')), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN try_cast(trim(json_extract_string(element, '$."unit_price"')) AS DECIMAL(10, 2)) END AS unit_price
    FROM (
        SELECT event_id, customer_id, event_type, idx, json_extract(items, '$[' || idx || ']') AS element
        FROM (
            SELECT json_extract_string(doc, '$."event_id"') AS event_id,
                json_extract_string(doc, '$."customer_id"') AS customer_id,
                json_extract_string(doc, '$."event_type"') AS event_type,
                json_extract(doc, '$."items"') AS items
            FROM event_fields
            WHERE json_type(doc, '$."items"') = 'ARRAY'
        ), LATERAL (SELECT unnest(range(CAST(json_array_length(items) AS BIGINT))) AS idx)
    )
),
customer_behavior AS (
    SELECT d.customer_id, d.customer_segment, d.city,
        count(e.event_id) AS total_events,
        count(*) FILTER (WHERE e.event_type = 'product_view') AS product_views,
        count(*) FILTER (WHERE e.event_type = 'add_to_cart') AS add_to_cart_events,
        count(*) FILTER (WHERE e.event_type = 'purchase') AS purchase_events,
        count(DISTINCT e.session_id) AS sessions,
        min(e.event_timestamp) AS first_event_at,
        max(e.event_timestamp) AS last_event_at
    FROM dim_customers d LEFT JOIN stg_events e ON e.customer_id = d.customer_id
    GROUP BY ALL
)
