WITH {staging_ctes}
SELECT * FROM clean
