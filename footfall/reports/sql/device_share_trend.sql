-- Each day's device mix against that of a week before.
WITH daily AS (
    SELECT day, count(*) AS total, count(*) FILTER (device = 'mobile') AS mobile,
        count(*) FILTER (device = 'tablet') AS tablet,
        count(*) FILTER (device = 'desktop') AS desktop
    FROM dated_logs
    GROUP BY day
)
SELECT d.day, d.mobile, d.tablet, d.desktop, d.total - d.mobile - d.tablet - d.desktop AS other,
    d.mobile / d.total AS mobile_share, mobile_share - before.mobile / before.total AS share_change,
    d.total / before.total AS growth
FROM daily d LEFT JOIN daily before ON before.day = d.day - 7
