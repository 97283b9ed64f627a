WITH {staging_ctes}
SELECT experiment_name, variant, c_users AS control_users, c_activations AS control_activations,
       c_conversions AS control_conversions, c_new_bookings AS control_new_bookings,
       users, activations, conversions, new_bookings
FROM paired
