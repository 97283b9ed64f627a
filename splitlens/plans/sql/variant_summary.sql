WITH {staging_ctes}
SELECT * FROM arms
