WITH {funnel_ctes}
SELECT experiment_name, person_id, booking_date, booking_finance_id, booking_date IS NOT NULL AS new_booking_flag
FROM booked
