-- How often each flag fires, with its percentage rounded half to even.
WITH rounded AS (
    SELECT *, round_even(10000 * true_count / nullif(row_count, 0), 0)::BIGINT AS hundredths FROM flag_totals
)
SELECT flag, true_count, true_pct, (row_number() OVER (ORDER BY true_count DESC, flag))::INT AS report_position,
       printf('- %s: %d (%d.%02d%%)', flag, true_count, hundredths // 100, hundredths % 100) AS summary_line
FROM rounded
