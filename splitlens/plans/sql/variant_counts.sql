WITH {staging_ctes}
SELECT experiment_name, variant, users, activations, conversions, new_bookings FROM arms
