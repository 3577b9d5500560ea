WITH visits AS (
    SELECT timezone('UTC', event_ts)::DATE AS day, user_id, count(*) AS events
    FROM product_events
    WHERE event_name IN ('session_started', 'feature_used')
    GROUP BY ALL
)
SELECT activity_date, (sum(events) FILTER (day = activity_date))::BIGINT AS event_count,
       count(DISTINCT user_id) FILTER (day = activity_date) AS daily_users,
       count(DISTINCT user_id) FILTER (day > activity_date - 7) AS weekly_users,
       count(DISTINCT user_id) AS monthly_users
FROM (SELECT DISTINCT day AS activity_date FROM visits) JOIN visits ON day BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
