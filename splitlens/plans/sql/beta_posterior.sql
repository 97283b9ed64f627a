WITH {staging_ctes}
SELECT experiment_name, variant, 'activation_rate' AS metric,
       1.0 + activations AS posterior_a, 1.0 + users - activations AS posterior_b FROM arms
UNION ALL
SELECT experiment_name, variant, 'conversion_rate', 1.0 + conversions, 1.0 + users - conversions FROM arms
UNION ALL
SELECT experiment_name, variant, 'new_booking_rate', 1.0 + new_bookings, 1.0 + users - new_bookings FROM arms
