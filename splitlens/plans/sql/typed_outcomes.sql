WITH {staging_ctes}
SELECT * FROM typed
