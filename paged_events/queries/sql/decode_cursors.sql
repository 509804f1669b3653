-- The position and expiry in each request's cursor.
SELECT DISTINCT request_id, cursor_ts, expires_ms,
    expires_ms::HUGEINT * 1000 < epoch_us(sent_at) AS expired,
    coalesce(cursor_id = '00000000-0000-0000-0000-000000000000', false) AS is_token
FROM http_requests
LEFT JOIN cursor_fields ON cursor_text = request_cursor
