WITH {staging_ctes}
SELECT experiment_name, variant, 'activation_rate' AS metric, activations AS successes, users AS trials,
       activations / nullif(users, 0) AS rate FROM arms
UNION ALL
SELECT experiment_name, variant, 'conversion_rate', conversions, users, conversions / nullif(users, 0) FROM arms
UNION ALL
SELECT experiment_name, variant, 'new_booking_rate', new_bookings, users, new_bookings / nullif(users, 0) FROM arms
