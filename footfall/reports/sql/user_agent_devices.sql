-- Each agent's keywords and its share of its device class.
SELECT user_agent,
    array_to_string(
        [word FOR word IN ['mobile', 'tablet', 'web'] IF word IN lower(user_agent)], ',')
        AS keywords,
    device, count(*) AS requests, count(DISTINCT ip_address) AS addresses,
    count(*) / sum(count(*)) OVER (PARTITION BY device) AS device_share
FROM requests
GROUP BY user_agent, device
