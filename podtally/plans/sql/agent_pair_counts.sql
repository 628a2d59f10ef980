-- Pairs of events at one address, by their two different agents.
WITH presence AS (SELECT encoded_ip, user_agent, count(*) AS n FROM request_events GROUP BY ALL)
SELECT
    a.user_agent AS agent_a,
    b.user_agent AS agent_b,
    a.user_agent || '||' || b.user_agent AS pair_label,
    sum(a.n * b.n)::BIGINT AS event_pairs
FROM presence AS a
JOIN presence AS b ON a.encoded_ip = b.encoded_ip AND a.user_agent <> b.user_agent
GROUP BY ALL
