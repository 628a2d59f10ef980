-- The events with a readable time that no bot made, with their player.
-- uses: timed_events, players
SELECT * FROM timed_events JOIN players USING (user_agent) WHERE NOT bot
