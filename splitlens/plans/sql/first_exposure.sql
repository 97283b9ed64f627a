WITH {funnel_ctes}
SELECT experiment_name, user_id, variant, person_id, first_exposure_ts, device_type, traffic_source, region, exposures
FROM first_hits
