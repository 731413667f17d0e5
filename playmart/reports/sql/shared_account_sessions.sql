WITH sessions AS (
    SELECT user_id, session_id, min(location) AS location, min(ts) AS started, max(ts) AS ended
    FROM {{session_events}}
    WHERE location IS NOT NULL
    GROUP BY user_id, session_id
)
SELECT s.*, count(*) AS conflicts
FROM sessions s JOIN sessions o
  ON o.user_id = s.user_id AND o.location <> s.location
 AND o.started <= s.ended AND s.started <= o.ended
GROUP BY ALL
