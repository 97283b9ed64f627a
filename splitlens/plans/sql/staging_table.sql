SELECT user_id, experiment_name, variant, first_exposure_date, region, device_type, package_group,
       list_size_group, is_eligible_visitor, is_activated, is_converted, new_booking_flag, nb_mrr,
       total_revenue, contamination_flag, duplication_rank
FROM outcomes_staging
