-- uses: described_users
WITH accounts AS (
    SELECT date_trunc('month', min(registered_on))::DATE AS cohort_month,
           count(DISTINCT event_time::DATE) AS days
    FROM described_users
    WHERE account IS NOT NULL
    GROUP BY account
)
SELECT cohort_month, count(*) AS account_count, count(*) FILTER (days > 1) AS returning_count,
       returning_count / account_count AS returning_share,
       sum(count(*)) OVER (ORDER BY cohort_month)::BIGINT AS cumulative_count
FROM accounts
WHERE cohort_month IS NOT NULL
GROUP BY cohort_month
