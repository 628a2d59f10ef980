-- Downloads and listeners for every subset of app, device and system.
-- uses: downloads
SELECT
    ['app,device,os', 'app,device', 'app,os', 'app', 'device,os', 'device', 'os', 'total']
        [grouping(d.app, d.device, d.os) + 1] AS breakdown,
    coalesce(d.app, '*') AS app,
    coalesce(d.device, '*') AS device,
    coalesce(d.os, '*') AS os,
    count(*) AS downloads,
    count(DISTINCT (encoded_ip, user_agent)) AS listeners,
    count(*) / (SELECT count(*) FROM downloads) AS download_share
FROM downloads AS d
GROUP BY CUBE (d.app, d.device, d.os)
HAVING count(*) > 0
