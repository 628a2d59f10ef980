-- Every agent of the events, and of the access log once trimmed.
SELECT user_agent FROM request_events
UNION
SELECT regexp_replace(coalesce(user_agent, ''), '^[\s\v]+|[\s\v]+$', '', 'g') FROM access_log
