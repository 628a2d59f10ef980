-- Every readable time of the logs, with the UTC instant that it names.
SELECT text, clock - to_minutes(if(sign = '-', -zone_minutes, zone_minutes)) AS ts
FROM (
    SELECT
        *,
        try_cast(day || ' ' || time || left(fraction, 7) AS TIMESTAMP) AS clock,
        ('0' || hours)::INT * 60 + ('0' || minutes)::INT AS zone_minutes
    FROM (
        SELECT
            text,
            unnest(regexp_extract(
                text,
                '^(\d{4}-\d\d-\d\d)[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(\.\d{1,9})?'
                    || '(?:Z|([+-])(\d\d):?([0-5]\d))?$',
                ['day', 'time', 'fraction', 'sign', 'hours', 'minutes']
            ))
        FROM (SELECT event_time AS text FROM request_events UNION SELECT started_at FROM access_log)
    )
)
WHERE clock IS NOT NULL AND zone_minutes <= 18 * 60
