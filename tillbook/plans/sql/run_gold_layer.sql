SELECT dense_rank() OVER (ORDER BY month, channel NULLS FIRST) AS report_position, *
FROM $job(gold_monthly_channel_performance)
