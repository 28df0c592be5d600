-- How often each coordinate check fails.
SELECT flag AS geo_check,
       list_position(['missing_coordinates_flag', 'zero_coordinates_flag', 'longitude_positive_flag',
                      'implausible_ca_coordinates_flag', 'invalid_coordinates_flag'], flag) AS report_position,
       true_count AS issue_count, true_pct AS issue_pct
FROM flag_totals WHERE report_position > 0
