-- Each live request once, with the time that it is counted under.
SELECT DISTINCT *, coalesce(requested_at, received_at) AS sent_at FROM pair_requests
