-- Each attempt once, and whether it answers its request within the retry limit.
SELECT DISTINCT *,
    coalesce(status = 200, false) AND attempt <= if(feed IN ('hourly', 'daily'), 5, 1) AS is_answer
FROM responses
