SELECT ledger_id, last_day(written_on - INTERVAL 1 MONTH) AS period_end,
       strftime(period_end, '%Y%m%d') AS period_compact,
       strftime(period_end, '%Y-%m-%d') AS period_iso,
       strftime(period_end, '%Y.%m') AS report_month
FROM failure_ledgers
