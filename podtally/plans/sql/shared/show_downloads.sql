-- The downloads of catalogued episodes, with their catalog entry.
-- uses: downloads
SELECT * FROM downloads JOIN episode_catalog USING (episode_id)
