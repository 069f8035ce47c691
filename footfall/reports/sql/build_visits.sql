-- Each visit with its volume and its first and last page.
SELECT ip_address, user_agent, started_at, max(instant) AS ended_at, count(*) AS requests,
    count(DISTINCT page) AS pages, coalesce(sum(bytes), 0)::bigint AS bytes,
    first(page ORDER BY instant, line_id, page) AS entry_page,
    last(page ORDER BY instant, line_id, page) AS exit_page
FROM visit_requests
GROUP BY ALL
