-- Each user name with the least name that it reaches over non-gateway addresses.
WITH RECURSIVE
logins AS (SELECT DISTINCT ip_address, user_name FROM requests WHERE user_name <> '-'),
private AS (SELECT * FROM logins QUALIFY count(*) OVER (PARTITION BY ip_address) <= 10),
reach AS (
    SELECT user_name, user_name AS other FROM logins
    UNION
    SELECT reach.user_name, there.user_name
    FROM reach
    JOIN private here ON here.user_name = reach.other
    JOIN private there ON there.ip_address = here.ip_address
),
members AS (
    SELECT user_name, min(other) AS group_name, count(*) AS accounts FROM reach GROUP BY ALL
),
used AS (
    SELECT group_name, count(DISTINCT ip_address) AS addresses
    FROM members LEFT JOIN private USING (user_name)
    GROUP BY ALL
)
SELECT user_name, group_name, accounts, addresses FROM members JOIN used USING (group_name)
